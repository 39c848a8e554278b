"""League operators: ``DataFrame -> DataFrame`` functions over Spark plans."""
