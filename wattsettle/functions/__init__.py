"""Column expressions for text, dates, exact decimals, prices and validation. All run inside the JVM."""
