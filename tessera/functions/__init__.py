"""Column expressions shared by the operators. All run inside the JVM."""
from tessera.functions.numbers import is_strict_int, strict_int
from tessera.functions.text import jvm_split, jvm_trim, tokens

__all__ = [
    "is_strict_int",
    "jvm_split",
    "jvm_trim",
    "strict_int",
    "tokens",
]
