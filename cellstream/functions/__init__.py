"""Column expressions used by the operators; all run inside the JVM."""
from cellstream.functions.text import decode_text, java_split, valid_utf8

__all__ = [
    "decode_text", "java_split",
    
    "valid_utf8",
]
