"""Column expressions shared by the operators: text handling, parsing of the
export formats, exact rounding and surrogate-key numbering."""
