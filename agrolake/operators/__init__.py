"""DataFrame -> DataFrame steps.  Each composes with ``DataFrame.transform``."""
