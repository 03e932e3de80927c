"""SMILES text helpers: core extraction and tokenization as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chemsift.settings import SMILES_TOKEN_PATTERN


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def smiles_core(col) -> Column:
    """The text before the first space; a CXSMILES suffix after it is dropped."""
    return F.substring_index(_c(col), " ", 1)


def smiles_token_array(col) -> Column:
    """Successive leftmost matches of the token pattern over the core.

    Unknown characters are skipped by the matcher, so callers check
    :func:`tokens_cover_core` before trusting the tokens.
    """
    return F.regexp_extract_all(smiles_core(col), F.lit(SMILES_TOKEN_PATTERN), 0)


def tokens_cover_core(col, tokens: Column) -> Column:
    """True when the tokens rejoin to the whole, non-empty core."""
    core = smiles_core(col)
    return (F.length(core) > 0) & (F.array_join(tokens, "") == core)
