"""Column expressions for numbers, text, keys, timestamps, CSV fields and variant call fields."""
