"""The corpus operators against plain Python over small rows made up for these tests."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from cinerank.llm import decontamination, html_text, line_dedup, mixing, quality_rules, quote_threads, rank_tokens, \
    simhash, token_counts, toxicity, url_filters
from cinerank.llm.components import component_roots

DOCS = "doc_id long, text string, lang string, source string, WORDS string"


def texts(seed=1, n=60):
    """Texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ßb", "A1"]
    passage = " ".join(rng.choices(vocabulary, k=14))
    out = []
    for _ in range(n):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        out.append("\n".join(lines + [passage] * rng.choice([0, 0, 1])))
    for text in out[:12]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        out += [text, " ".join(words)]
    return out + [None, "", " \n ", "one", "one", passage.upper(), "long " * 5000], passage


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x") for i, t in enumerate(texts()[0])]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_plain_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["", None, " a", "a  b", "a\n b", "x<|endoftext|> y", "don't  we'll \t x", "日本 語 " * 50, "a\x1c b \x85c"]
    counter = token_counts.TokenCounter(token_counts.load_encoder(path), batch_chars=50, most_words=20)
    every = odd + texts()[0]
    assert list(counter.count_all(every)) == counter.encode([t or "" for t in every])
    assert "".join(token_counts.split_text("ab cd  ef gh", 3)) == "ab cd  ef gh"


def test_repeated_words_and_policies(spark, docs):
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.repeated_words(words) == len(hit)
    ledger = quality_rules.rule_ledger(docs).select("doc_id", "quality.failures")
    kept = quality_rules.keep_passing(docs)
    mask = quality_rules.policy_mask("prose-1")
    failures = [r["failures"] for r in ledger.collect()]
    assert kept.columns == docs.columns and kept.count() == sum(not f & mask for f in failures)
    for r in quality_rules.rule_ablation(ledger).collect():
        bit = quality_rules.BIT[r["rule"]]
        assert (r["n_failed"], r["n_failed_alone"]) == (sum(bool(f & bit) for f in failures), failures.count(bit))


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (None, 1)]
    found = component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(60, 50)}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_links_are_exact(spark, docs):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 64, 300, dtype=np.uint64)
    near = centres ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    points = np.unique(np.concatenate([centres, near, near ^ np.uint64(6), np.arange(64, dtype=np.uint64)]))
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "p long"))
    linked = dict(map(tuple, component_roots(links).collect()))
    label = np.arange(len(points))
    close = np.bitwise_count(points[:, None] ^ points) <= 3
    for _ in points:
        label = np.where(close, label, len(points)).min(axis=1)
    groups = {}
    for p, want in zip(points.view(np.int64).tolist(), label):
        groups.setdefault(want, set()).add(linked.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)

    text = "One two three  FOUR\nfive"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five")]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.filter("trim(coalesce(text, '')) = 'one'").count() == 1


def test_decontamination(spark, docs):
    passage = texts()[1]
    items = spark.createDataFrame([(1, passage), (2, "one"), (3, None), (4, "..."), (None, "w1 w2")], "item_id int, text string")
    windows = {tuple(w[i:i + min(10, len(w))]): n for n, t in ((1, passage), (2, "one"), (None, "w1 w2"))
               for w in [t.lower().replace("É".lower(), "É").split()] for i in range(max(1, len(w) - 9))}
    want = {}
    for d, text in docs.select("doc_id", "text").collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(decontamination.WORDS, text or "")]
        hit = {i + j for w in windows for i in range(len(words)) if tuple(words[i:i + len(w)]) == w for j in range(len(w))}
        want[d] = (len(words), len(hit))
    found = decontamination.find_passages(docs, items).withColumn("n", decontamination.words_in(F.col("spans")))
    assert {r["doc_id"]: (r["n_words"], r["n"]) for r in found.collect()} == want
    assert decontamination.drop_contaminated(docs, items).count() == sum(not n for _, n in want.values())
    cut = decontamination.cut_passages(docs, items)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert decontamination.find_passages(docs, items.limit(0)).filter("size(spans) > 0").count() == 0


def test_line_dedup_is_exact(docs):
    lines, removed = [], {}
    for d, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        for at, line in enumerate((text or "").lower().split("\n")):
            words = line.split()
            tokens = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
            if any(len(tokens & t) >= 0.8 * len(tokens | t) for t in lines if tokens):
                removed.setdefault(d, set()).add(at)
            lines.append(tokens)
    found = line_dedup.earlier_matches(docs, "doc_id", "text")
    assert {r["key"]: set(r["removed"]) for r in found.collect()} == removed
    assert line_dedup.remove_repeated_lines(docs).columns == docs.columns


def test_lines_of_any_length_are_indexed_in_one_pass(spark):
    docs = spark.createDataFrame([(1, "one two three four five six\none two\n\none")], "doc_id int, text string")
    index = line_dedup.with_prefix(line_dedup.word_hashes(docs, "doc_id", "text").filter("size(words) > 0"), [], 0.8)
    assert {(r.line, len(r.prefix)) for r in index.collect()} == {(0, 1), (1, 0), (3, 0)}


def test_common_tokens_change_the_index_but_no_match(docs, monkeypatch):
    def found():
        return {(r.key, r.doc, tuple(sorted(r.removed))) for r in line_dedup.earlier_matches(docs, "doc_id", "text").collect()}

    expected = found()
    monkeypatch.setattr(line_dedup, "COMMON", 2)
    assert found() == expected


def test_copies_with_short_lines_go_completely(spark):
    text = "A Title\nthis line has more than five words\n\nThe end"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "a  title\nThe end of it")], "doc_id int, text string")
    assert {tuple(r) for r in line_dedup.remove_repeated_lines(docs).collect()} == {(1, text), (3, "The end of it")}


def test_rows_without_own_keys_lose_only_repeated_lines(spark):
    """The sentences are made up; each stands once but for the last."""
    def line(name):
        return f"the {name} has seven words of text"

    rows = [(1, f"{line('cat')}\n{line('shared')}"), (1, f"{line('dog')}\n{line('cow')}"), (None, f"{line('fox')}\n{line('owl')}"),
            (None, f"{line('elk')}\n{line('shared')}"), (None, None), (2, f"{line('ant')}\n{line('shared')}")]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    lines = [line for r in kept if r["text"] for line in r["text"].split("\n")]
    assert sorted(lines) == sorted({line for _, text in rows if text for line in text.split("\n")}) and len(kept) == 6
    assert (None, f"{line('elk')}\n{line('shared')}") in [tuple(r) for r in kept]
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_mixing_shares_shortages_among_siblings_first(spark):
    rows = [(i, "a", "x", 10) for i in range(50)] + [(i, "a", "y", 10) for i in range(5)] + [(i, "b", "z", 10) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id int, d string, s string, n int")
    mixed = mixing.mix_to_weights(docs, {"d": F.col("d"), "s": F.col("s")}, F.col("n"), {("a",): 1.0, ("b",): 1.0},
                                  total_tokens=1000, epochs=2)
    got = {r["s"]: (r["t"], r["e"]) for r in mixed.groupBy("s").agg(F.sum("n_tokens").alias("t"), F.max("epoch").alias("e")).collect()}
    assert got == {"x": (400, 1), "y": (100, 2), "z": (500, 1)}
    assert mixing.mix_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_counts_real_tokens(spark, docs):
    encode = token_counts.load_encoder(token_counts.default_tokenizer())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns + ["mix_domain", "mix_lang", "mix_source", "epoch", "n_tokens"]
    rows = mixed.select("text", "n_tokens").collect()
    assert rows and [r["n_tokens"] for r in rows] == encode([r["text"] for r in rows])


def test_rank_counts_equal_the_json_file():
    count, encode = rank_tokens.load_ranks(rank_tokens.default_ranks()), token_counts.load_encoder(token_counts.default_tokenizer())
    odd = ["", " a", "a  b\n\n", "don't  we'll \t x", "日本 語 " * 50, "a\x1c b \x85c", "x" + " " * 60_000 + "y", "b" * 20_000]
    assert [count(t) for t in odd] == encode(odd)


def test_equal_rows_without_keys_keep_the_budget(spark):
    """All columns are made up; two have the names of steps of the mix."""
    docs = spark.createDataFrame([(None, 10, i, "r", "p") for i in [0] * 500], "doc_id int, n int, uses int, rest string, PLACE string")
    mixed = mixing.mix_to_weights(docs, {"d": F.lit("a")}, F.col("n"), {}, total_tokens=100).collect()
    assert len(mixed) == 10 and {(r["uses"], r["rest"], r["epoch"]) for r in mixed} == {(0, "r", 1)}


def plain_budgets(leaves, weights, budget, epochs, depth=1):
    """Token budgets of the leaves by repeated sharing: a branch that fills up leaves its rest to the others."""
    if len(next(iter(leaves))) < depth:
        return {path: budget for path in leaves}
    branches = {}
    for path, tokens in leaves.items():
        branches.setdefault(path[:depth], {})[path] = tokens
    room = {b: sum(some.values()) * epochs for b, some in branches.items()}
    shares, open_branches = {}, set(branches)
    while open_branches:
        level = (budget - sum(shares.values())) / sum(weights.get(b, 1.0) for b in open_branches)
        full = {b for b in open_branches if room[b] <= weights.get(b, 1.0) * level}
        shares |= {b: room[b] if full else weights.get(b, 1.0) * level for b in full or open_branches}
        open_branches -= full or open_branches
    return {path: share for b, some in branches.items()
            for path, share in plain_budgets(some, weights, shares[b], epochs, depth + 1).items()}


def test_mix_equals_plain_budgets(spark):
    rng = random.Random(6)
    for total in (300, 4000, 20_000):
        rows = [(i, rng.choice("ab"), rng.choice("xyz"), rng.choice([1, 5, 60])) for i in range(200)]
        weights = {("a",): 3.0, ("b", "x"): 5.0, ("a", "z"): 0.5}
        docs = spark.createDataFrame(rows, "doc_id int, d string, s string, n int")
        mixed = mixing.mix_to_weights(docs, {"d": F.col("d"), "s": F.col("s")}, F.col("n"), weights, total, epochs=2).collect()
        leaves = {}
        for _, d, s, n in rows:
            leaves[d, s] = leaves.get((d, s), 0) + n
        for leaf, budget in plain_budgets(leaves, weights, total, 2).items():
            mine = [(r["epoch"], r["n_tokens"], r["doc_id"]) for r in mixed if (r["d"], r["s"]) == leaf]
            taken = sum(n for _, n, _ in mine)
            last = [n for e, n, _ in mine if e == max(m[0] for m in mine)] if mine else [0]
            assert budget - 1e-6 <= taken < budget + max(last) + 1e-6
            whole = {i for i, d, s, _ in rows if (d, s) == leaf}
            assert taken < leaves[leaf] or {i for e, _, i in mine if e == 1} == whole


def test_toxicity_learns_words_from_labels(spark):
    """The insults are invented, so only the labels can tell them."""
    rng = random.Random(2)
    plain, bad = [f"word{i}x" for i in range(300)], ["grobnik", "zarfel", "mulvet"]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (rng.sample(bad, 2) if i % 8 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(500)], "doc_id int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 8 == 0) for i in range(800)) and scores[900] == scores[901] < 0.5
    assert toxicity.score_texts(docs.limit(0), labels).count() == 0


def test_every_telling_term_votes(spark):
    """The words are invented."""
    rows = [(f"bad{i}" if toxic else f"fine{i}", toxic) for i in range(500) for toxic in [1] * 20 + [0] * 20]
    voters = toxicity.choose_voters(spark.createDataFrame(rows, "text string, toxic int"))
    assert {f"bad{i}".encode() for i in range(500)} <= set(voters)


def test_joint_votes_equal_a_matrix_product(monkeypatch):
    monkeypatch.setattr(toxicity, "PAIRS_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    matrix, weights = rng.random((30, 9)) < 0.3, rng.random(30)
    cast = toxicity.Votes.of(pd.Series([np.flatnonzero(row) for row in matrix]))
    sums = toxicity.joint_votes(cast, weights, 9).reindex(range(81), fill_value=0).to_numpy().reshape(9, 9)
    assert np.allclose(sums, (matrix * weights[:, None]).T @ matrix)


def test_page_text():
    page = ("<title>no</title><h1>A &amp; B</h1><p>one<br>two<p>three <b>bold</b><span hidden>no</span><ul><li>a<li>b"
            "<ol><li>c<li>d</ol></ul><table><tr><th>k<th>v<tr><td>long<td>2</table>end<script>'</p>'</script> 1 < 2")
    assert html_text.page_text(page) == ("A & B\n\none\ntwo\n\nthree bold\n\n- a\n- b\n  1. c\n  2. d\n\n"
                                         "k     v\nlong  2\n\nend 1 < 2")
    assert html_text.page_text(None) == html_text.page_text("") == html_text.page_text("</p></div><!-- x") == ""
    assert html_text.page_text("<div>" * 30_000 + "deep") == "deep"


def test_page_text_after_an_open_head():
    for rest in ("<p>Hello", "Hello", "<meta name=a><style>p {}</style>\n<b>Hello</b>", "</p>&#32;Hello", "<body>Hello"):
        assert html_text.page_text("<head><title>T</title>" + rest) == "Hello"
    assert html_text.page_text("<head> <template><p>no</p></template><script>no</script> </head>") == ""


def test_only_attributes_hide_text():
    shown = ['title="Ten hidden gems"', 'class="nav hidden wide"', "data-hidden", "title='style=\"display:none\"'",
             'data-style="display:none"', 'alt=hidden']
    gone = ["hidden", "HIDDEN=''", 'class="a"hidden', 'id=a hidden', "style='color:red; display : none'", "style=visibility:hidden"]
    assert [html_text.page_text(f"<div {a}>x</div>") for a in shown + gone] == ["x"] * len(shown) + [""] * len(gone)


def test_url_filters(spark):
    entries = spark.createDataFrame([("bad.org", "spam", True, "2024-01-05"), ("bad.org", "spam", False, "2024-01-09"),
                                     ("x.good.org", "ads", True, "2024-01-01"), (None, "ads", True, "2024-01-01")],
                                    "domain string, list string, listed boolean, changed_at string")
    captures = spark.createDataFrame([
        (1, "http://www.BAD.org/a", "2024-01-05"), (2, "http://bad.org", "2024-01-09"), (3, "http://notbad.org", "2024-01-06"),
        (4, "https://u@x.good.org:80/", "2024-02-01"), (5, "https://good.org", "2024-02-01"), (6, None, "2024-01-06"),
        (7, "http://bad.org", None)], "id int, url string, fetched_at string")
    assert {r["id"] for r in url_filters.keep_unlisted(captures, entries).collect()} == {2, 3, 5, 6, 7}


def test_quotes_give_reply_order(spark):
    """The mails are made up."""
    rows = [("t", 1, 1, "a", "Hello there"), ("t", 2, 2, "b", "> hello  THERE!\nHi"), ("t", 3, 3, "a", "Yes\n> Hi\n>> Hello there"),
            ("t", 4, 4, "c", "> Hello there\nOther"), ("t", 5, 5, "c", None), (None, 6, 6, "c", "> unknown\nnew")]
    found = quote_threads.conversations(spark.createDataFrame(rows, "thread string, id int, sent int, role string, text string"))
    assert {tuple(r)[1:4] + (r["text"],) for r in found.collect()} == {
        (1, 0, 1, "Hello there"), (1, 1, 2, "Hi"), (1, 2, 3, "Yes"), (1, 1, 4, "Other"), (5, 0, 5, ""), (6, 0, 6, "new")}


def test_cut_and_interleaved_quotes_find_their_message(spark):
    """The mails are made up."""
    rows = [(1, "First point\n\nSecond point\n\nThird point"), (2, "Other news"), (3, "> Other news\nAgreed"),
            (4, "> First point\n>\n> Second point\nAgreed"),  # two of three paragraphs
            (5, "> ... point\nWhat?\n> Third point\nFine"),  # the first quote is cut
            (6, "> Agreed\n>> Other news\nGood"),  # two mails say so; the deeper quote tells which
            (7, "> Agreed\nThanks"), (8, "> Agr...\n>> Second point\nBye")]
    mails = spark.createDataFrame([("t", i, i, "a", text) for i, text in rows], "thread string, id int, sent int, role string, text string")
    parents = {r["id"]: r["parent"] and r["parent"]["id"] for r in quote_threads.reply_parents(mails).collect()}
    assert parents == {1: None, 2: None, 3: 2, 4: 1, 5: 1, 6: 3, 7: 4, 8: 4}
