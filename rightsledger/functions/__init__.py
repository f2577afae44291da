"""Pure, row-level column expressions that are evaluated in the JVM."""
