"""Near-copy groups against a comparison of all pairs."""

import random
import re

from regionlens.llm.near_copies import MISS, bands_for, near_copy_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def plainly(rows, n, percent):
    sets = {d: shingles(t, n) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def grouped(spark, rows, n, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept)
            for r in near_copy_groups(spark, docs, n, percent).collect()}


def test_bands_miss_little():
    for percent in (80, 85, 95):
        bands, rows = bands_for(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= MISS


def test_equals_comparison_of_all_pairs(spark):
    """Copies with up to 20 % of their words changed, some copied in turn."""
    rng = random.Random(5)
    pool = [f"Word{i}" for i in range(3000)]
    rows = []
    for _ in range(6):
        family = [rng.choices(pool, k=rng.randint(5, 120))]
        for _ in range(25):
            words = list(rng.choice(family))
            for _ in range(rng.randint(0, max(1, len(words) // 15))):
                words[rng.randrange(len(words))] = rng.choice(pool)
            family.append(words)
        rows += [" ".join(w) for w in family]
    rows += [None, "", "  ", "one", "ONE", "one two", "Été", "été"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert grouped(spark, rows, 3, 85) == plainly(rows, 3, 85)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(3, "a b c d", 1), (3, "a b c d", 1), (2, "A b c  d", 2), (None, "a b c d", 3)],
        "doc_id long, text string, first int")
    got = sorted(tuple(r) for r in near_copy_groups(spark, docs, 3, 85).collect())
    assert got == [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False)]
    assert near_copy_groups(spark, docs.limit(0), 3, 85).count() == 0
