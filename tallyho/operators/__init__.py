"""DataFrame -> DataFrame steps. They chain with ``DataFrame.transform``."""
