"""Column expressions shared by the operators."""

from evlake.functions.columns import created_month, quoted, relative_path, text_to_int

__all__ = ["created_month", "quoted", "relative_path", "text_to_int"]
