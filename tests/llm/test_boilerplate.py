"""Spread lines against plain counting on made-up pages."""

import random
from collections import defaultdict

from resalelens.llm.boilerplate import remove_spread_lines


def rows():
    rng, out = random.Random(4), []
    shared = {f"footer number {k} of many sites": k for k in range(1, 12)}  # on k sites each
    for site in range(12):
        for page in range(6):
            own = [" ".join(rng.choices("abcdefghijklmnop", k=12)) + f" {site} {page}" for _ in range(6)]
            own += [(" " + s.upper() if page else s) for s, k in shared.items() if site < k]
            rng.shuffle(own)
            out.append((len(out), "\n".join([*own, "Read more", "©", ""]), None if site == 3 else f"site{site}"))
    copied = "\n".join("copied page line with words " + str(k) for k in range(8))
    out += [(1000 + k, copied, f"site{k}") for k in range(12)]
    return out + [(2000, None, "site1"), (2001, "", None), (None, "footer number 11 of many sites\n" + "own words here " * 9, "site1"), out[0]]


def plain(rows, min_sites):
    key = lambda line: line.strip().lower()
    said = lambda text: [x for x in (text or "").split("\n") if any(map(str.isalnum, x))]

    def on_many_sites(texts):
        sites = defaultdict(set)
        for text, site, among in texts:
            for line in said(text):
                if among is None or key(line) in among:
                    sites[key(line)].add(site)
        return {line for line, s in sites.items() if len(s) >= min_sites}

    spread = on_many_sites((text, site, None) for _, text, site in rows)
    shared = lambda text: sum(len(x) + 1 for x in said(text) if key(x) in spread)
    found = on_many_sites((text, site, spread) for _, text, site in rows if text and shared(text) <= 0.5 * (len(text) + 1))
    for i, text, site in rows:
        yield i, text and "\n".join(x for x in text.split("\n") if key(x) not in found), site


def test_lines_on_many_sites_go(spark):
    docs = spark.createDataFrame([(*r, "x") for r in rows()], "doc_id long, text string, source string, line string")
    for min_sites in (5, 11):
        got = [tuple(r)[:3] for r in remove_spread_lines(docs, min_sites).collect()]
        assert sorted(got, key=str) == sorted(plain(rows(), min_sites), key=str)
    counted = remove_spread_lines(docs, 5, removed_col="line").where("doc_id >= 1000").select("line").distinct().collect()
    assert [r["line"] for r in counted] == [0]


def test_short_lines_go_and_signs_stay(spark):
    own = [" ".join(f"own{k}{w}" for w in "abcdefgh") for k in range(6)]
    docs = spark.createDataFrame([(k, f"{own[k]}\nRead more\n***\n2024\nÉté", f"s{k}") for k in range(6)], "doc_id long, text string, source string")
    assert sorted(r["text"] for r in remove_spread_lines(docs).collect()) == [f"{x}\n***" for x in own]


def test_short_texts_lose_long_footers_and_copies_stay(spark):
    """Six sites share a footer; three more texts are shorter than it, and one article is copied to all sites."""
    footer = "\n".join(f"footer line {k} with quite a few more words" for k in range(6))
    article = "\n".join(f"copied article line {k} with quite a few more words" for k in range(9))
    own = [" ".join(f"own{k}word{w}" for w in range(60)) for k in range(6)]
    texts = [*own, "Sold.", "Moved to May.", "", *[article] * 6, *[f"{article}\nEdited on site {k}" for k in range(6)]]
    docs = spark.createDataFrame([(k, f"{x}\n{footer}", f"s{k % 6}") for k, x in enumerate(texts)], "doc_id long, text string, source string")
    assert [r["text"] for r in remove_spread_lines(docs).orderBy("doc_id").collect()] == texts


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert remove_spread_lines(empty).collect() == []
