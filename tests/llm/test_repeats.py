"""Near copies, repeated passages, site lines and benchmark leaks against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm.decontamination import benchmark_matches
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.repeated_passages import Reference, repeated_passages
from tessera.llm.site_lines import drop_site_lines, host_of, html_lines
from tessera.llm.words import sequence_hashes, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _copies(spark, odd_docs):
    """The odd rows and made-up documents with a growing number of changed words, in groups."""
    rng = random.Random(7)
    words = ["w%d" % k for k in range(3000)]
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 60, 200, 400]))
        for copy in range(14):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((1000 + group * 20 + copy, " ".join(text).upper() if copy % 5 == 1 else " \n".join(text)))
    return odd_docs.select("doc_id", "text", "id", "component").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, odd_docs, no_docs):
    docs = _copies(spark, odd_docs)
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    reach = {k: k for k in sets}

    def top(k):
        while reach[k] != k:
            k = reach[k]
        return k

    ids = sorted(k for k in sets if k is not None)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                reach[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert got == {k: (len(x), top(k), k is None or top(k) == k) for k, x in sets.items()}
    assert len({x[1] for x in got.values()}) < len(got) - 30
    assert near_duplicates(spark, no_docs).count() == 0


def test_repeated_passages(spark, odd_docs, no_docs):
    docs, window = _copies(spark, odd_docs), 35
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    counts = Counter(tuple(x[k:k + window]) for x in words.values() for k in range(len(x) - window + 1))
    for row in repeated_passages(spark, docs, block_bytes=20_000).collect():
        own = words[row.doc_id]
        gone = {j for k in range(len(own) - window + 1) if counts[tuple(own[k:k + window])] > 1 for j in range(k, k + window)}
        assert row.text == " ".join(x for k, x in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert {j for span in row.passages for j in range(span.start, span.end)} == gone
    assert repeated_passages(spark, no_docs).count() == 0


def test_passages_are_removed_only_where_the_words_agree():
    """With hashes that take many words for one another, results stay those of the texts."""
    rng = random.Random(5)
    base = ["w%d" % rng.randrange(100) for _ in range(60)]
    swapped = [x if k % 20 else "v" + x[1:] for k, x in enumerate(base)]
    texts = pa.array([" ".join(x).encode() for x in (base, swapped, ["new", *base[5:50], "end"])], pa.large_binary())
    words = words_of(texts)
    words.hash[:] = 7
    reference = Reference(texts.slice(0, 1), 35)
    reference.hashes = sequence_hashes(words.hash, 35)[:1]
    reference.places, reference.ends = np.array([0]), np.array([60])
    begin, end = reference.factors(words)
    assert (begin.tolist(), end.tolist()) == ([0], [60])


def test_site_lines(spark, odd_docs, no_docs):
    pages = [("a.example", f"menu\ntext {k}\n  menu  \n\nfoot") for k in range(20)] + [("a.example", "menu\nfoot"), ("a.example", None)]
    pages += [("b.example", "menu\nonly here"), (None, "menu"), ("c.example", "")]
    df = spark.createDataFrame([(k, *x, 7) for k, x in enumerate(pages)], "page bigint, host string, text string, _pages int")
    got = {r.page: r.text for r in drop_site_lines(df, "host", "text", ratio=0.5).collect()}
    want = {k: text for k, (_, text) in enumerate(pages)} | {k: f"text {k}\n" for k in range(20)}
    assert got == want
    assert drop_site_lines(odd_docs, "lang", "text").exceptAll(odd_docs).count() == 0
    assert drop_site_lines(no_docs, "lang", "text").columns == no_docs.columns


def test_near_copies_keep_their_lines_until_they_are_removed(spark):
    rng = random.Random(4)
    line = lambda: " ".join("w%d" % rng.randrange(5000) for _ in range(20))
    base, rows = [line() for _ in range(6)], []
    for k in range(300):
        lines = list(base) if k % 3 == 0 else [line() for _ in range(6)]
        if k % 3 == 0:
            words = lines[k // 3 % 6].split()
            words[rng.randrange(20)] = f"changed{k}"
            lines[k // 3 % 6] = " ".join(words)
        rows.append((k, "site", "\n".join([*lines, "all rights reserved"] if k % 5 == 0 else lines)))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    cleaned = drop_site_lines(docs, "source", "text")
    assert {r.doc_id: r.text for r in cleaned.collect()} == {k: x.removesuffix("\nall rights reserved") for k, _, x in rows}
    kept = {r.doc_id for r in near_duplicates(spark, cleaned, percent=80, rows=10).where("kept").collect()}
    assert kept == {0} | {k for k in range(300) if k % 3}


def test_small_sites_lose_their_site_lines(spark):
    texts = ["Opening hours of the museum", "How to reach us by train", "Works of the last century", "Tickets and guided tours"]
    pages = [(k, "small.example", f"{x}\nImprint and contact") for k, x in enumerate(texts)] + [(4, "other.example", "Imprint and contact\nOne page")]
    df = spark.createDataFrame(pages, "page bigint, host string, text string")
    got = {r.page: r.text for r in drop_site_lines(df, "host", "text").collect()}
    assert got == dict(enumerate([*texts, "Imprint and contact\nOne page"]))


def _plain_site_lines(pages, ratio):
    """The rule for sites without near copies, in plain Python."""
    on, totals = Counter(), Counter()
    for host, text in pages.values():
        totals[host] += 1
        on.update({(host, line.strip(" ")) for line in text.split("\n")})
    drop = {x for x, n in on.items() if x[1] and n >= 2 + (len(x[1]) < 12) and n > ratio * totals[x[0]]}
    left = {k: "\n".join(x for x in text.split("\n") if (host, x.strip(" ")) not in drop) for k, (host, text) in pages.items()}
    return {k: x if x.strip(" \n") else pages[k][1] for k, x in left.items()}


def test_site_lines_against_a_plain_version(spark):
    rng = random.Random(8)
    common = ["Home", "Imprint and contact", "All rights reserved by the owner", "  Read more articles  ", ""]
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    # Columns named like the ones that the operator adds.
    pages = {k: (f"h{k % 7}", "\n".join([*rng.sample(common, rng.randint(0, 3)), *(" ".join(word() for _ in range(rng.randint(1, 9)))
                                                                                  for _ in range(rng.randint(0, 6)))])) for k in range(150)}
    df = spark.createDataFrame([(k, *x, k, k, k) for k, x in pages.items()], "page int, _site string, text string, _drop int, _page int, _keys int")
    got = drop_site_lines(df, "_site", "text", ratio=0.3)
    assert got.columns == df.columns and got.where("_drop <> page or _page <> page or _keys <> page").count() == 0
    assert {r.page: r.text for r in got.collect()} == _plain_site_lines(pages, 0.3)


def test_the_rest_of_a_page_is_not_rewritten_to_be_checked(spark):
    pages = [(k, "h", f"Imprint and contact\n  \n{'' if k % 4 else f'page {k}'}") for k in range(12)]
    cleaned = drop_site_lines(spark.createDataFrame(pages, "page int, host string, text string"), "host", "text")
    assert {r.page: r.text for r in cleaned.collect()} == {k: x if k % 4 else f"  \npage {k}" for k, _, x in pages}
    assert "translate(" not in cleaned._jdf.queryExecution().optimizedPlan().toString()


def test_text_of_pages_with_odd_markup(spark):
    # Made-up markup, with open tags and comments among it.
    pages = {"a<!-- <b> -->b<SCRIPT x>1</p></script >c": "a\nb\nc", "<p>x <B class='y'>bold</b> <br>y</ a>": "\nx bold \ny\n",
             "1 < 2 <em": "1 < 2 <em", "<!-- open <i>z</i>": "<!-- open z", "<style>p</script>q": "\np\nq", "<div <b>>t": "\nt"}
    df = spark.createDataFrame([(x,) for x in pages], "html string")
    assert {r.html: r.text for r in df.select("html", html_lines(df.html).alias("text")).collect()} == pages


def test_a_large_site_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {x: spark.conf.get(x, None) for x in settings}
    for x, value in settings.items():
        spark.conf.set(x, value)
    try:
        df = spark.range(0, 6000, 1, 12).selectExpr(
            "if(id % 3 = 0, concat('h', id % 500), 'big') AS host",
            "concat('Imprint and contact\n', sha2(string(id), 512), ' ', sha2(string(-id), 512)) AS text")
        cleaned = drop_site_lines(df, "host", "text")
        assert cleaned.where("text like 'Imprint%'").count() == 0
        cleaned.collect()
        assert "skewed" in cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        for x, value in before.items():
            spark.conf.unset(x) if value is None else spark.conf.set(x, value)


def test_page_text_and_host(spark):
    row = spark.sql("SELECT 'HTTPS://me@Www.Site.example:80/x' AS url, '<p>a <b>b</b><br>c &amp;lt; &copy;<script>d()</script><!-- e --></p>' AS html")
    host, text = row.select(host_of(row.url), html_lines(row.html)).first()
    assert host == "www.site.example" and text.split() == ["a", "b", "c", "&lt;", "©"]


def test_benchmark_leaks(spark, odd_docs, no_docs):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))
    items = [text(n) for n in (15, 30, 60)]
    few = items[1].replace("a", "", 3)
    near = [items[0].upper(), items[1].replace(" ", " - "), few, items[2][40:], text(50)]
    docs = [f"{text(30)} {x}. {text(40)}" for x in near]
    benchmark = spark.createDataFrame([(k, x, 1) for k, x in enumerate([*items, None, "", "tiny"])], "item_id bigint, text string, edits int")
    df = odd_docs.select("doc_id", "text", "id").unionByName(
        spark.createDataFrame([(500 + k, x) for k, x in enumerate(docs)], "doc_id bigint, text string"), allowMissingColumns=True)
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(spark, df, benchmark).collect()}
    assert got == {(500, 0), (501, 1), (502, 1), (503, 2)}
    assert benchmark_matches(spark, no_docs, benchmark).count() == 0
    assert benchmark_matches(spark, df, benchmark.where("false")).count() == 0


def test_partial_quotes_are_found_wherever_they_begin(spark):
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    item, rows = letters(320), []
    for start in range(201):
        quote = item[start:start + 120]
        edited = "".join("0" if k % 15 == 7 else x for k, x in enumerate(quote))
        far = "".join("0" if k % 8 == 4 else x for k, x in enumerate(quote))
        rows += [(3 * start + k, f"{letters(90)} {x} {letters(70)}") for k, x in enumerate((quote, edited, far))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(6, letters(200)), (7, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(spark, docs, benchmark).collect()}
    assert found == {(k, 7) for k, _ in rows if k % 3 < 2}
