"""Column expressions shared by the operators; all evaluate inside the JVM."""

from tillroll.functions.money import exact_sum, money
from tillroll.functions.parsing import parse_decimal_double, parse_invoice_time, parse_truncated_int
from tillroll.functions.text import all_ascii_digits, ascii_digits, contains_any_term, read_terms, whole_word_pattern

__all__ = [
    "all_ascii_digits",
    "ascii_digits",
    "contains_any_term",
    "exact_sum",
    "money",
    "parse_decimal_double",
    "parse_invoice_time",
    "parse_truncated_int",
    "read_terms",
    "whole_word_pattern",
]
