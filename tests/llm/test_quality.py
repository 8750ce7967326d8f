import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, empty, texts
from vitrina.llm.html_extraction import extract_main_text, main_text
from vitrina.llm.quality_classifier import features, fit_quality, held_out, quality_score
from vitrina.llm.quality_rules import CUTOFFS, at_most, choose_cutoffs, judge_quality, text_counts_of
from vitrina.llm.secret_scan import KINDS, find_secrets, mask_secrets, spans_text

LABELS = "doc_id long, quality int"


def corpus(n):
    """Made-up good texts, and bad ones full of symbols, with their labels."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(60, 90))]
        good = i % 4 != 0
        rows.append((i, " ".join(w if good else w + rng.choice(["###", "***", "%%%"]) for w in words), "en", int(good)))
    return rows


def test_counts_by_brute_force():
    for text in [t or "" for t in texts()] + ["a b c a b c a b c d", "a a a a", "x #$ | <b>\nx #$ | <b>\n \n \n!"]:
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert text_counts_of(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                            len(lines) - len(set(lines)), len(covered))


def test_exact_binomial_bound():
    assert at_most(0, 299, 0.01, 0.05) and not at_most(0, 298, 0.01, 0.05)
    assert not at_most(1, 299, 0.01, 0.05) and not at_most(0, 0, 0.5, 0.05)


def test_cutoffs_reject_few_good_texts():
    counts = {("en", "m", True): Counter({0: 990, 30: 10}), ("en", "m", False): Counter({40: 50}),
              ("fr", "m", True): Counter({0: 20}), ("fr", "m", False): Counter({40: 5})}
    (chosen,) = choose_cutoffs(counts, 0.02, 0.05)
    assert chosen.stratum == "en" and chosen.cutoff in CUTOFFS and 0.6 <= chosen.cutoff < 0.8


def test_rules_of_a_stratum_share_its_false_rejections():
    counts = {}
    for measure in "abcde":  # each could reject another 1 % of the good texts
        counts["en", measure, True] = Counter({0: 9900, 30: 100})
        counts["en", measure, False] = Counter({25: 500})
    assert choose_cutoffs(counts, 0.02, 0.05) == []
    assert len(choose_cutoffs(counts, 0.1, 0.05)) == 5


def test_rules_keep_good_and_reject_bad(spark):
    rows = corpus(2400)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q) for i, _, _, q in rows] + [(None, 1), (1, None)], LABELS)
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(kept[i] == bool(q) for i, _, _, q in rows)
    odd = judge_quality(documents(spark), labels)
    assert odd.count() == documents(spark).count() and odd.where("kept is null or base_failed is null").count() == 0
    assert judge_quality(empty(spark), labels).count() == 0
    assert judge_quality(docs, spark.createDataFrame([], LABELS)).where("kept").count() == len(rows)


def test_classifier_on_held_out_texts(spark):
    rows = corpus(600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, _, q in rows] + [(None, 1), (1, None)], LABELS)
    weights = fit_quality(docs, labels, max_examples=300)
    scored = docs.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select(
        "quality", quality_score(F.col("text"), weights).alias("score")).collect()
    assert len(scored) > 100
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) / len(scored) > 0.97
    odd = documents(spark).select(quality_score(F.col("text"), weights)).collect()
    assert all(0 <= score <= 1 for (score,) in odd)
    none = fit_quality(docs, spark.createDataFrame([], LABELS))
    assert docs.select(quality_score(F.col("text"), none)).first()[0] == 0.5


def spans(text):
    """The spans of the kinds that count alone, found with Python's expressions."""
    found = []
    for number, least, flags in ((0, 0, re.A), (1, 20, 0), (2, 24, 0)):
        pattern = {0: KINDS[0].pattern, 1: "AKIA[A-Z0-9]+", 2: "[0-9a-f]+"}[number]
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text, flags)
                  if len(m[0]) >= least and (number or len(m[2]) >= 6)]
    return sorted(found)


# Credentials below are made up for the tests.
CREDENTIALS = [
    "é password=hunter2hunter2 and token: 'abc' API_KEY=\"Zz+/9=.-_x\"", "secret: token=abcdef1 passwd = x",
    "AKIA" + "Q7" * 8 + " AKIAAKIA" + "B" * 15 + " AKIASHORT", "0123456789abcdef" * 2 + "g" + "ab" * 11,
    "token=" + "deadbeef" * 4, "😀 secret=😀secret=abcdefg", "ſecret=longenough Key tokenK=1", "password=a1b2c3" * 50]


def test_patterns_that_count_alone(spark):
    rows = [(t,) for t in [*texts(), *CREDENTIALS]]
    docs = spark.createDataFrame(rows, "text string")
    for text, base, found in find_secrets(docs).collect():
        assert [tuple(s) for s in base] == spans(text or "")
        assert set(base) <= set(found)


def test_weak_parts_count_only_together(spark):
    key = "wJalrXUtnFEMI7bPxRfiCYEXA"
    apart = " filler" * 80
    cases = {f"user=anna {key}": {"key", "login"}, f"{key} only": set(), f"user=anna{apart} {key}": set(),
             f"https://db.example.com/x {key}": {"key"}, "user=anna https://db.example.com": set(),
             "user=anna password=hunter22": {"assign", "login"}}
    got = find_secrets(spark.createDataFrame([(t,) for t in cases], "text string")).select("text", spans_text(F.col("secrets")))
    assert {t: {s.split(":")[0] for s in found.split(",") if s} for t, found in got.collect()} == cases


def test_masking_leaves_the_rest(spark):
    docs = documents(spark, CREDENTIALS)
    clean = mask_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    for text, masked in docs.select("doc_id", "text").join(clean.selectExpr("doc_id", "text as masked"), "doc_id").select(
            "text", "masked").distinct().collect():
        covered = {i for a, _, b in spans(text or "") for i in range(a, b)}
        rest = "".join("\0" if i in covered else c for i, c in enumerate(text or ""))
        assert (masked or "") == re.sub("\0+", "[secret]", rest) or "\0" in (text or "") or "secret]" * 2 in masked
    assert mask_secrets(empty(spark)).count() == 0


def test_features_do_not_depend_on_texts_seen_before():
    longer, shorter = features("~" * 80)[0], features("~" * 64)[0]
    assert longer[0] != shorter[0]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies, sadly. Accept?</div>
<article><header><h2>A headline</h2></header><p>First &amp; long   paragraph, with <b>bold</b>ness. It goes on, and on.
<p>Second one<br>has &eacute; and a <a href="x">link</a>. More text follows, as it does.</p>
<ul><li>One point<li>Another</ul><div class="ad">Buy now!</div></article>
<div id="comments"><p>Nice article, thanks. I liked it, a lot.</p></div>
<form><label>Mail</label><button>Go</button></form><footer>&copy; All rights, reserved.</footer></body></html>"""


def test_main_text_of_a_page(spark):
    want = ("A headline First & long paragraph, with boldness. It goes on, and on. Second one has é and a link. "
            "More text follows, as it does. One point Another")
    assert main_text(PAGE) == want
    plain = PAGE.replace("<article>", "<div class='story'>").replace("</article>", "</div>").replace("header>", "div>")
    assert "First & long" in main_text(plain) and "cookies" not in main_text(plain) and "Nice" not in main_text(plain)


LONG = "<p>A paragraph of running text, which goes on for a while, as such paragraphs do. It ends here.</p>"


def test_short_sections_of_a_long_article_stay():
    for outer in ("article", "div"):
        page = f"<{outer}><section id=a>{LONG * 60}</section><section id=b><h2>Thanks</h2><p>To all, as ever.</p></section></{outer}>"
        assert main_text(page).endswith("It ends here. Thanks To all, as ever.")
        page = f"<body><{outer}><h1>Headline</h1><div class=content>{LONG * 9}</div></{outer}></body>"
        assert main_text(page).startswith("Headline A paragraph")
    assert main_text(f"<div><p>{'One, two. ' * 999}</p></div><div class=b>{LONG}</div>").endswith("It ends here.")


def test_names_of_wrappers_and_sections_do_not_cost_text():
    text = "A paragraph of running text, which goes on for a while, as such paragraphs do. It ends here."
    for wrapper in ("class='content-sidebar-wrap'", "class=overflow-hidden", "style='overflow:hidden'", "aria-hidden=false", "class='post comments-open'"):
        assert main_text(f"<body><div {wrapper}><h1>Headline</h1>{LONG * 3}</div></body>") == " ".join(["Headline", *[text] * 3])
    page = (f"<article><header class='entry-header'><h1>Headline</h1></header>{LONG * 5}<section id='related-work'><h2>Related</h2>"
            f"<p>Few.</p></section><div class='related'>{LONG}</div><div class=promo>Buy now!</div><p hidden>Not shown, at all.</p>"
            f"<p style='color:red; display: none'>Nor this, ever.</p></article><div id=comments>{LONG * 40}</div>")
    assert main_text(page) == " ".join(["Headline", *[text] * 5, "Related Few.", text])


def test_links_within_the_text_stay():
    text = "A paragraph of running text, which goes on for a while, as such paragraphs do. It ends here."
    sources = "<h2>Sources</h2><ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>"
    story = f"<h1><a href='/t'>Headline</a></h1>{LONG * 3}<p>See <a href=c>the longer report</a>.</p>{sources}"
    menu = "<ul>" + "<li><a href=x>Some page</a>" * 9 + "</ul>"
    want = " ".join(["Headline", *[text] * 3, "See the longer report. Sources First source Second source"])
    assert main_text(f"<body>{menu}<article>{story}</article>{menu}</body>") == want
    assert main_text(f"<body><div>{menu}</div><div class=story>{story}</div><div>{menu}</div></body>") == want
    assert main_text(f"<body>{menu}{story}</body>") == want
    assert main_text(f"<body><div>{menu}</div><div class=a>{LONG}</div><div class=b>{LONG}</div></body>") == f"{text} {text}"


def test_odd_pages(spark):
    pages = [None, "", "   ", "<", "no markup, just text", "<p>open", "</p></div>x", "<!-- <p>a</p>", "<script>x", "<a href='>'>y</a>z",
             "<p>" * 2000 + "deep", "<p a=\"" * 2000, "<nav>only</nav>"]
    docs = spark.createDataFrame([(p,) for p in pages], "html string")
    got = dict(zip(pages, (t for (t,) in docs.coalesce(1).select(extract_main_text(F.col("html"))).collect())))
    assert got[None] == got[""] == got["<!-- <p>a</p>"] == got["<script>x"] == got["<nav>only</nav>"] == ""
    assert got["no markup, just text"] == "no markup, just text" and got["<p>open"] == "open"
    assert got["<p>" * 2000 + "deep"] == "deep"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = corpus(400)
    extra = [(1000 + i, rows[1][1] + f" password=hunter2hunter{i}", "en") for i in range(3)] + [(2000, rows[2][1], "en"), (2001, None, None)]
    docs = spark.createDataFrame([r[:3] for r in rows] + extra, "doc_id long, text string, lang string")
    docs.withColumn("source", F.lit("s")).withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, _, q in rows], LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_stages_take_effect(spark, folder):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i, _, _, q in corpus(400) if q}
    assert good <= kept[0] and not kept[0] & ({i for i in range(400)} - good)
    assert 2 not in kept[1] and 2000 in kept[1]
    assert good - {2} - kept[3] == set() and kept[2] == kept[3]
    assert docs.where("text like '%hunter2%'").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[3]


@pytest.mark.parametrize("page", [
    '<p class="x>some text here, yes.</p>' * 28_000, "<div>" * 20_000 + "a</b1></section></table>" * 40_000,
    "<div>" * 100_000 + "Text, yes." + "</div>" * 100_000, "<div>" * 50_000 + "<p><a href=x>link</a></p>" * 30_000,
    "<a '\"" * 200_000, "<" + "a" * 1_000_000, "<!" * 500_000])
def test_broken_pages_take_time_in_proportion_to_their_length(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 15


def test_captions_belong_to_the_text():
    page = f"<body><article><h1>Head</h1>{LONG}<figure><img src=a><figcaption>A caption.</figcaption></figure>{LONG}</article></body>"
    assert "A caption." in main_text(page) and main_text(page).startswith("Head")


def test_many_secrets_of_one_text_are_placed_and_masked(spark):
    """Made-up credentials, more than are put together at once."""
    rng = random.Random(8)
    parts = ["password = hunter2secret", "AKIA" + "Q" * 16, "0123456789abcdef" * 2, "é word", "token: abc", "\n"]
    text = " ".join(rng.choice(parts) for _ in range(5000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    wanted = [(m.start(), n, m.end()) for n, kind in enumerate(KINDS) if kind.alone
              for m in re.finditer(kind.pattern, text, re.A) if len(m.group(kind.group)) >= kind.least]
    found = find_secrets(docs, ["doc_id"]).first()
    assert [tuple(s) for s in found["base"]] == sorted(wanted) and len(wanted) > 2000
    assert found["secrets"] == found["base"]
    pattern = "password = hunter2secret|AKIAQ{16}|(?:0123456789abcdef){2}"
    assert mask_secrets(docs).first()["text"] == re.sub(pattern, "[secret]", text)
