"""Column expressions shared by the operators (all JVM-side built-ins)."""

from amrflow.functions.text import (
    MISSING_TOKENS,
    clean_token,
    first_line,
    trim_blank,
)
from amrflow.functions.names import assembly_sample_name, hit_file_sample_id

__all__ = [
    "MISSING_TOKENS",
    "clean_token",
    "first_line",
    "trim_blank",
    "assembly_sample_name",
    "hit_file_sample_id",
]
