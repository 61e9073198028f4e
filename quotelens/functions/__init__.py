"""Column expressions: feed white space, tokenising, typing of prices and dates, exact rounding."""
