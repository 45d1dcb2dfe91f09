"""Column expressions for text cleaning, identifiers, user-facing text and genome tokens. All run in the JVM."""
