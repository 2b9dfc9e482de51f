"""Text preprocessing for language-model training. No other part of the library depends on this.

Operators read only the columns they specify, so extra columns can have any name. Null text is
treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
"""
