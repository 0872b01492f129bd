"""Near-duplicate descriptions and product groups against brute-force answers."""

from __future__ import annotations

import itertools
import unicodedata

from salesmart.operators.graph import product_groups
from salesmart.operators.similarity import similar_descriptions
from salesmart.plans import products


def words(text):
    return set(unicodedata.normalize("NFC", text).lower().split())


def brute_pairs(texts, t=0.8):
    out = {}
    for a, b in itertools.combinations(sorted(set(texts)), 2):
        wa, wb = words(a), words(b)
        if wa and wb:
            j = len(wa & wb) / len(wa | wb)
            if j >= t:
                out[(a, b)] = j
    return out


def test_small_texts_match_brute_force(spark):
    # Made-up product texts: variants in case, spacing, accent form and one word more or less.
    texts = [
        "PLUM WOVEN BASKET TEA-TOWEL RACK",
        "plum woven basket tea-towel rack",
        "PLUM  WOVEN BASKET TEA-TOWEL RACK ",
        "PLUM WOVEN BASKET TEA-TOWEL RACK SMALL",
        "RED WOVEN BASKET TEA-TOWEL RACK",
        "CAFÉ MUG",
        "CAFÉ MUG",
        "SET OF 3 SOUP JARS",
        "SET OF 3 SOUP JARS GARDEN STYLE",
        "SET OF 3",
        "   ",
        "A B C D E F G H I J",
        "A B C D E F G H I K",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    got = {(r.description_a, r.description_b): r.jaccard for r in similar_descriptions(df).collect()}
    want = brute_pairs(texts)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_real_descriptions_match_shared_word_join(spark, sf001, duck_sf001):
    got = {(r.description_a, r.description_b): r.jaccard for r in products.similar_descriptions(spark, sf001).collect()}
    sql = """
    WITH t AS (SELECT DISTINCT description AS d FROM (SELECT description FROM stock_catalog
                                                      UNION ALL SELECT description FROM invoice_lines)
               WHERE description IS NOT NULL),
    w AS (SELECT d, list_distinct(list_filter(regexp_split_to_array(lower(nfc_normalize(d)), '\\s+'), lambda x: x <> ''))
                 AS ws FROM t),
    e AS (SELECT d, unnest(ws) AS word, ws FROM w WHERE len(ws) > 0),
    c AS (SELECT DISTINCT a.d AS a, b.d AS b, a.ws AS wa, b.ws AS wb FROM e a JOIN e b ON a.word = b.word AND a.d < b.d)
    SELECT a, b, len(list_intersect(wa, wb)) / len(list_distinct(list_concat(wa, wb))) AS j FROM c
    WHERE len(list_intersect(wa, wb)) / len(list_distinct(list_concat(wa, wb))) >= 0.8
    """
    want = {(a, b): j for a, b, j in duck_sf001.sql(sql).fetchall()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def union_find_groups(codes, edges):
    parent = {c: c for c in codes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_desc = {}
    for code, desc in edges:
        by_desc.setdefault(desc, []).append(code)
    for members in by_desc.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in codes:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_product_groups_match_union_find(spark, sf001, duck_sf001):
    codes = [r[0] for r in duck_sf001.sql(
        "SELECT DISTINCT stock_code FROM (SELECT stock_code FROM stock_catalog UNION ALL "
        "SELECT stock_code FROM invoice_lines) WHERE stock_code IS NOT NULL").fetchall()]
    edges = duck_sf001.sql(
        "SELECT DISTINCT stock_code, description FROM (SELECT stock_code, description FROM stock_catalog UNION ALL "
        "SELECT stock_code, description FROM invoice_lines) WHERE stock_code IS NOT NULL AND description IS NOT NULL"
    ).fetchall()
    want = union_find_groups(codes, edges)
    got = {r.stock_code: (r.group_code, r.group_size) for r in products.product_groups(spark, sf001).collect()}
    assert got == want


def test_chain_links_into_one_group(spark):
    # Made-up catalog: A-B share a text, B-C share another, D stands alone.
    catalog = spark.createDataFrame(
        [("A", "X"), ("B", "X"), ("C", "Y"), ("D", "Z")], "stock_code string, description string")
    lines = spark.createDataFrame([("B", "Y"), ("E", None)], "stock_code string, description string")
    got = {r.stock_code: (r.group_code, r.group_size) for r in product_groups(lines, catalog).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}
