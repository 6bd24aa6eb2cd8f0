"""Column-level building blocks: quoting, boolean text, templates, checked casts."""

from ferry.functions.booleans import boolean_text_invalid, parse_boolean_text
from ferry.functions.casting import checked_cast
from ferry.functions.identifiers import col, quote
from ferry.functions.templates import lenient_select, render_template

__all__ = [
    "boolean_text_invalid",
    "checked_cast",
    "col",
    "lenient_select",
    "parse_boolean_text",
    "quote",
    "render_template",
]
