"""Heavy atom count and molecular weight of listed compounds, from their SMILES."""

from __future__ import annotations

import re
from collections import Counter
from math import fsum
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift import runtime, settings
from chemsift.operators.smiles_text import with_validity

_TOKEN = re.compile(settings.SMILES_TOKEN_PATTERN)
# Isotope, element, and the hydrogens after an optional stereo mark.
_BRACKET = re.compile(r"\[[0-9]*([A-Za-z][a-z]?)(?:@+(?:[A-Z]{2}[0-9]+)?)?(?:H([0-9]*))?")
_ORDERS = {"-": 1, "=": 2, "#": 3, "$": 4, ":": 1, "/": 1, "\\": 1}


class Element(NamedTuple):
    symbol: str
    mass: float
    valences: list[int]


def atom_counts(smiles: str, elements: dict[str, Element]) -> Counter[str] | None:
    """How many atoms of each element a molecule has, hydrogens included.

    ``elements`` goes by the written form, so aromatic atoms have entries of their
    own.  None if a bond or ring label stands where it joins nothing.
    """
    atoms: list[str] = []
    bonds: list[int] = []
    branches: list[int | None] = []
    rings: dict[str, tuple[int, int]] = {}
    counts: Counter[str] = Counter()
    last: int | None = None  # the atom that the next one is bonded to
    order, before = 0, "start"
    for token in _TOKEN.findall(smiles.split(" ")[0]):
        if token in _ORDERS:
            kind = "bond"
        elif token in "().":
            kind = token
        else:
            kind = "ring" if token[0] in "%0123456789" else "atom"
        if (before == "bond" and kind not in ("atom", "ring")) or (kind == "ring" and before not in ("atom", "bond", "ring")):
            return None
        if kind == "bond":
            order = _ORDERS[token]
        elif kind == "(":
            branches.append(last)
        elif kind == ")":
            last = branches.pop()
        elif kind == ".":
            last = None
        elif last is None and kind == "ring":
            return None
        elif kind == "ring":
            if token in rings:
                other, given = rings.pop(token)
                bonds[other] += order or given or 1
                bonds[last] += order or given or 1
            else:
                rings[token] = last, order
            order = 0
        else:
            if last is not None:
                bonds[last] += order or 1
            bonds.append((order or 1) if last is not None else 0)
            atoms.append(token)
            last, order = len(atoms) - 1, 0
        before = kind
    if before == "bond":
        return None
    for token, bonded in zip(atoms, bonds):
        if token[0] == "[":
            written, hydrogens = _BRACKET.match(token).groups()
            if written not in elements:  # the second letter belongs to something else
                written = written[0]
            counts["H"] += int(hydrogens or 1) if hydrogens is not None else 0
        else:
            written, valences = token, elements[token].valences
            if token.islower():
                counts["H"] += max(min(valences) - bonded - 1, 0)
            else:
                counts["H"] += min((v - bonded for v in valences if v >= bonded), default=0)
        symbol = elements[written].symbol
        counts[symbol] += 1
        counts["heavy"] += symbol != "H"
    return counts


def with_properties(listing: DataFrame, valences: DataFrame) -> DataFrame:
    """id, smiles, hac, heavy_atoms, mw and weight of every listing, repeats included.

    heavy_atoms and weight are null for SMILES that are no molecule.  Isotopes count
    with the average mass of their element.  Rows stay where they are: nothing is
    shuffled.
    """
    runtime.ship_package(listing.sparkSession)
    elements: dict[str, Element] = {}
    for row in valences.collect():  # the table of elements has a fixed size
        element = Element(row["symbol"], row["mass"], list(row["valences"]))
        elements |= {name: element for name in (row["symbol"], row["aromatic_symbol"]) if name}
    masses = {e.symbol: e.mass for e in elements.values()}

    @F.pandas_udf("heavy_atoms int, weight double")
    def properties(smiles: pd.Series) -> pd.DataFrame:
        found = []
        for text in smiles:
            counts = atom_counts(text, elements) if isinstance(text, str) else None
            if counts is None:
                found.append((None, None))
            else:
                heavy = counts.pop("heavy", 0)
                found.append((heavy, fsum(n * masses[symbol] for symbol, n in counts.items() if n)))
        return pd.DataFrame(found, columns=["heavy_atoms", "weight"]).astype({"heavy_atoms": "Int32", "weight": "float64"})

    checked = with_validity(runtime.spread(listing.select("id", "smiles", "hac", "mw")), valences)
    return checked.withColumn("found", properties(F.when(F.col("valid"), F.col("smiles")))).select(
        "id", "smiles", "hac", "found.heavy_atoms", "mw", "found.weight")
