"""Column expressions for formulas and parsing rules, independent of any table schema."""
