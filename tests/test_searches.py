"""Many searches answered in one run equal one pattern match each."""

from __future__ import annotations

import re

from clinicspark.operators.search import answer_searches
from tests.builders import tables

# names made up for the test, with wildcards, a backslash, a line break and letters of both cases
NAMES = ["阿莫西林胶囊", "阿司匹林", "CT平扫", "ct增强", "100%葡萄糖", "a_b", "a\\b", "", None, "x\ny", "维生素C 100mg", "é", "𠮷野", "aaaa"]
TERMS = ["阿", "林", "阿%林", "西林", "CT", "ct", "%", "_", "__", "a_b", "a\\b", "100%", "100%mg", "生素C 1", "_____", "zzz", " ",
         "x_y", "É", "aaa", "𠮷_", "aaaaa", "2", "03", "99999999999999999999"]


def _matches(name: str | None, term: str, any_case: bool) -> bool:
    if any_case:
        name, term = name and name.lower(), term.lower()
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term)
    return name is not None and re.search(pattern, name, re.DOTALL) is not None


def test_searches_equal_one_match_each(spark):
    db = tables(spark, doctor=[{"doctor_id": i, "name": n} for i, n in enumerate(NAMES)],
                drug=[{"drug_id": i, "name": n} for i, n in enumerate(NAMES)], patient=[], check_item=[])
    asked = [(kind, by, term) for kind in ("doctor", "drug", "patient") for by in ("name", "id") for term in [*TERMS, "", None]]
    got = answer_searches(db, spark.createDataFrame(asked + asked[:5], "kind string, by string, term string"))
    want = [(kind, "name", term, i) for kind in ("doctor", "drug") for term in TERMS for i, name in enumerate(NAMES)
            if _matches(name, term, kind == "drug")]
    want += [(kind, "id", term, int(term)) for kind in ("doctor", "drug") for term in ("2", "03")]
    assert sorted(map(tuple, got.collect())) == sorted(want)
