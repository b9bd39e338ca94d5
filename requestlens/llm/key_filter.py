"""Drop most rows without a join partner before they are shuffled (see `operators.key_filter`)."""

from requestlens.operators.key_filter import BITS, keep_possible

__all__ = ["BITS", "keep_possible"]
