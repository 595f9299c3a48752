"""Secrets in texts made up for the test; none of the keys is real."""

import hashlib
import random
import re
import string

from orderlens.llm.secrets import PATTERNS, document_secrets

LETTERS = string.ascii_letters + string.digits


def base_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        pattern, flags = (pattern[4:], re.I | re.A) if pattern.startswith("(?i)") else (pattern, 0)
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m.group(group)) >= least]
    return sorted(found)


def test_known_kinds_equal_brute_force_and_random_keys_are_found(spark, scratch_dir):
    rng = random.Random(5)

    def drawn(alphabet, n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    parts = [
        lambda: "\U0001f600 é",
        lambda: f"Password: '{drawn(LETTERS, rng.randrange(3, 12))}'",
        lambda: f"api_key={drawn(LETTERS, 8)}",
        lambda: "AKIA" + drawn(string.ascii_uppercase, rng.randrange(14, 18)),
        lambda: drawn("0123456789abcdef", rng.randrange(22, 27)),
        lambda: "token",
    ]
    rows = [(i, " ".join(rng.choice(parts)() for _ in range(rng.randrange(12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " ".join(drawn("0123456789abcdef", 32) for _ in range(5000)))]
    keys = {1000 + i: drawn(LETTERS, 40) for i in range(100)}
    names = {2000 + i: "".join(rng.choice(["order", "Price", "Total", "Supplier", "count"]) for _ in range(6)) for i in range(500)}
    rows += [(i, f"see {t} here") for i, t in (keys | names).items()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in document_secrets(spark, scratch_dir).collect()}
    for i, text in rows:
        base = base_spans(text or "")
        digest = hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in base).encode()).hexdigest()
        kinds = [kind for _, _, kind, _ in base]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(map(kinds.count, ("assign", "access", "hex"))), i
        assert got[i].base_sha256 == digest, i
    assert sum(got[i].spans == "random:4:44" for i in keys) >= 90
    assert sum("random" in got[i].spans for i in names) <= 5
