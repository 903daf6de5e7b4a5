"""Native (JVM) column expressions for parsing stock codes, dates, amounts, labels and table cells."""
