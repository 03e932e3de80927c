"""Heavy atoms and weights on hand-worked molecules."""

import os

import pytest

from chemsift.operators.properties import with_properties

H, C, N, O, S, NA, CL = 1.008, 12.011, 14.007, 15.999, 32.06, 22.99, 35.45
WORKED = {
    "CCO": (3, 2 * C + 6 * H + O), "c1ccsc1": (5, 4 * C + 4 * H + S), "CCO.C": (4, 3 * C + 10 * H + O),
    "C1CC=1": (3, 3 * C + 4 * H), "C=1CC1": (3, 3 * C + 4 * H), "[Na+].[Cl-]": (2, NA + CL), "C#N": (2, C + H + N),
    "C[C@@H](N)O |&1:1|": (4, 2 * C + 7 * H + N + O), "c1cc[nH]c1": (5, 4 * C + 5 * H + N), "[2H]C": (1, C + 4 * H),
    "CS(=O)(=O)C": (5, 2 * C + 6 * H + S + 2 * O), "C(C)(C)(C)(C)C": (6, 6 * C + 15 * H), "C1C(N.C2CC2)C1.O": (8, 6 * C + 15 * H + N + O),
    "[NH4+]": (1, N + 4 * H), "[13CH3]C": (2, 2 * C + 6 * H), "C%12CC%12": (3, 3 * C + 6 * H), "C12CC1C2": (4, 4 * C + 6 * H),
}
INVALID = ["C=", "C=)C", "C(=)C", "C(C=)C", "C==C", "C(1)CC1", "C.1CC1", "C1CC", "Xx", "", " CCO", None]


def test_worked_molecules_and_invalid_ones(spark, tables_dir):
    valences = spark.read.parquet(os.path.join(tables_dir, "element_valences.parquet"))
    rows = [(str(i), s, 7, 1.5) for i, s in enumerate([*WORKED, *INVALID, "CCO"])]
    found = with_properties(spark.createDataFrame(rows, "id string, smiles string, hac int, mw double"), valences).collect()
    assert len(found) == len(rows)
    for row in found:
        heavy, weight = WORKED.get(row["smiles"], (None, None))
        assert row["heavy_atoms"] == heavy, row
        assert row["weight"] == (weight if weight is None else pytest.approx(weight, abs=1e-9)), row
        assert (row["hac"], row["mw"]) == (7, 1.5)
