"""Table operators: ``DataFrame -> DataFrame`` steps that compose with ``DataFrame.transform``."""
