"""Column expressions shared by the operators: labels, codes, dates, text, tokens."""
from clinicspark.functions.text import contains_pattern, is_blank, strip_ws
from clinicspark.functions.tokens import parse_check_token, parse_medication_token

__all__ = [
    
    
    "contains_pattern", "is_blank", "strip_ws",
    "parse_check_token", "parse_medication_token",
]
