"""Column functions for raw text: blanks, integers, datetimes, CSV and JSON. All run in the JVM."""
