"""The filter audit against filters that are really run in every order."""

import re
from itertools import permutations

from starmart.llm import filter_audit

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def failed(row, rows):
    text = row["text"] or ""
    words = [w for w in SPACES.split(text) if w]
    earlier = [r for r in rows if (r["text"] or "") == text and r["doc_id"] < row["doc_id"]]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": bool(earlier),
    }


def by_hand(rows, labels):
    """Every order run filter by filter over the remaining rows."""
    fails = {r["doc_id"]: failed(r, rows) for r in rows}
    want = {}
    for part in {r["lang"] or "" for r in rows}:
        ids = [r["doc_id"] for r in rows if (r["lang"] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                shares[f] += len(gone)
                only = [i for i in ids if [g for g in "ABCDE" if fails[i][g]] == [f]]
                all_failing = sum(fails[i][f] for i in ids)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                want[part, order, step] = [len(left), len(gone), all_failing - len(gone), len(only), good, toxic]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return want


def test_equals_running_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", long.upper(), "short", None, "", "short", "a " * 300, "A b c $", long, "é" * 40 + "AB", "é" * 80 + "AB", "x\x1fy " * 100]
    rows = [{"doc_id": i, "text": t, "lang": ("en", "de", None, "")[i % 4]} for i, t in enumerate(texts)]
    labels = {0: (1, 0), 2: (1, 1), 3: (0, 1), 4: (1, 0), 7: (1, 0), 10: (None, 1)}
    docs = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], 1) for r in rows], "doc_id long, text string, lang string, failures int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit(docs, marks).collect()}
    assert got == by_hand(rows, labels)


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(odd_documents, none).where("step = 5").collect()
    assert len(rows) == 120 * 4 and {r.part for r in rows} == {"en", "de", "fr", ""}
    assert filter_audit.audit(no_documents, none).count() == 0
