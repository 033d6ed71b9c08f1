"""Languages, toxicity, main text, benchmark passages and preferences on small made-up rows."""

from __future__ import annotations

import random
import re
from pydoc_data.topics import topics

import numpy as np
import pytest

from tripflow.llm import langid, toxicity
from tripflow.llm.decontaminate import Matcher, benchmark_passages, is_contaminated, without_benchmark_text
from tripflow.llm.maintext import Blocks, main_text
from tripflow.llm.preferences import format_preferences

SYLLABLES = {"xx": ["ta", "ko", "ri", "mo"], "yy": ["schl", "eu", "ng", "ei"], "zz": ["па", "ли", "жо", "ку"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, lang, made_up(rng, lang, 30)) for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(900, None, "tatata"), (901, "xx", None)]
    learned = langid.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    tests = [(lang, made_up(rng, lang, n)) for lang in SYLLABLES for n in (2, 10, 400_000 if lang == "xx" else 50)]
    tests += [("xx", tests[0][1].upper()), ("und", None), ("und", ""), ("und", "12 !? 😀"), ("xx", "ta")]
    found = spark.createDataFrame(tests, "expected string, text string").withColumn(
        "found", langid.language("text", learned, spark)).collect()
    assert [r.found.lang for r in found] == [r.expected for r in found]
    assert all(0 <= r.found.score <= 1 for r in found)
    assert all(r.found.accepted == (r.expected != "und") for r in found)


def test_languages_that_were_not_learned_are_rejected(spark):
    """English is learned from Python's own manual; the other sentences are made up."""
    paragraphs = [" ".join(p.split()) for topic in topics.values() for p in topic.split("\n\n")]
    english = [p for p in paragraphs if len(p) > 80 and re.fullmatch(r"[A-Z][a-z][A-Za-z ,.;:'\"()-]+\.", p)]
    learned = langid.train(spark.createDataFrame([("en", p) for p in english[::2]], "lang string, text string"))
    tests = [
        (False, "La nonna prepara il pane ogni mattina e lo porta ai vicini prima che vadano al lavoro."),
        (False, "De kinderen spelen buiten in de tuin terwijl hun vader de oude fiets van de buurman maakt."),
        (False, "Yarın sabah erkenden kalkıp köydeki büyük annemizi ziyaret etmek için yola çıkacağız."),
        (False, "Lapset leikkivät pihalla koko päivän, vaikka satoi lunta ja tuuli puhalsi järveltä."),
        (True, "The children play in the garden while their father mends the old bicycle of a neighbour."),
        (True, "Good morning"), (True, "Bread and tea, please."),
    ]
    found = spark.createDataFrame(tests, "english boolean, text string").select(
        "english", "text", langid.language("text", learned, spark)["accepted"].alias("accepted")).collect()
    assert [(r.text, r.accepted) for r in found] == [(r.text, r.english) for r in found]
    unseen = spark.createDataFrame([(p,) for p in english[1::2]], "text string")
    assert unseen.filter(langid.language("text", learned, spark)["accepted"]).count() >= 0.99 * len(english[1::2])


def test_probabilities_sum_to_one():
    keys = np.array([(a << 16) | (b << 8) | c for a, b, c in [(1, 2, 3), (1, 2, 4), (2, 3, 1), (3, 1, 2), (2, 4, 1)]])
    models = langid.Models({"xx": (np.sort(keys), np.array([5, 1, 2, 1, 2]))})
    for context in (0x0102, 0x0203, 0x0909):
        every = (context << 8) + np.arange(256)
        at = np.minimum(np.searchsorted(models.keys, every), len(models.keys) - 1)
        bits = np.where(models.keys[at] == every, models.seen[at, 0],
                        models.backoff[context, 0] + models.pair[every & 0xFFFF, 0])
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)


def test_pieces_of_a_long_text_count_once(monkeypatch):
    text, codes = "ab cd, efg " * 40, langid.letter_codes()
    whole = [k.tolist() for k, _ in langid.trigrams([text], codes)]
    monkeypatch.setattr(langid, "PIECE", 37)
    parts = [k for keys, _ in langid.trigrams([text], codes) for k in keys.tolist()]
    assert abs(len(parts) - len(whole[0])) <= 2 * len(text) // 37 + 2


def test_no_language_learned(spark):
    rows = spark.createDataFrame([(1, None, "text")], "doc_id long, lang string, text string")
    found = rows.select(langid.language("text", langid.train(rows), spark).alias("f")).first().f
    assert (found.lang, found.score, found.accepted) == ("und", 0.0, False)
    assert langid.in_known_language(rows).count() == 0


def test_group_names_do_not_make_a_text_toxic(spark):
    """In these made-up labels one group is mostly named in toxic texts."""
    rng = random.Random(2)
    neutral = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = rng.choices(neutral, k=25) + (["nastyword"] if toxic else [])
        if rng.random() < (0.8 if toxic else 0.1):
            words.append("women")
        rows.append((i, " ".join(words), int(toxic), None))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, score double")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "label"))
    tests = ["waa wab women", "waa wab men", "waa wab nastyword", "waa wab nastyword women", None, ""]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in tests], "text string").select(
        toxicity.toxicity("text", model, spark).alias("s")).collect()]
    assert scores[0] < 0.3 and abs(scores[0] - scores[1]) < 0.05 and min(scores[2:4]) > 0.7
    assert scores[4] == scores[5] < 0.5


def test_no_labels_score_one_half(spark):
    table = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, label int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "label"))
    assert table.select(toxicity.toxicity("text", model, spark).alias("s")).first().s == 0.5


# Made-up pages and their main texts.
PAGES = [
    ("""<nav><a href=/>Home</a></nav><div class="ad">Buy  this</div><article><h1>Fish &amp;
     chips</h1><p>One<br>two <b>three</b><p>Ok.</p><script>if (a < b) "</p>"</script><form>Name <input></form></article>
     <div id="comments"><article><p>I once had fish in a small town by the sea and it was good.</p></article></div>
     <footer>(c)</footer>""", "Fish & chips\nOne two three\nOk."),
    ("""<div class="page-layout has-sidebar header-fixed"><div id="site-header">Daily bread and news</div>
     <article class="post has-comments"><header class="entry-header"><h1>Late frost</h1></header>
     <p>The vines froze on Sunday night, and half of the harvest is lost.</p></article>
     <div class="comment-list"><p>We lit fires between the rows and that has helped a little.</p></div></div>""",
     "Late frost\nThe vines froze on Sunday night, and half of the harvest is lost."),
    ("""<div class="wrapper menu-closed"><h2>Frost again</h2><p>The plums froze as well, and so did the cherries at the river.</p>
     <div class="widget-2 sidebar-left">Call us when you see smoke above the rows at night.</div></div>""",
     "Frost again\nThe plums froze as well, and so did the cherries at the river."),
    ("""<article><h1><a href=/tide>Spring tide</a></h1><p>The quay is under water.</p><p class="advert">Boots for every foot.</p>
     <p>It will be dry by noon.</p><p class="newsletter-signup">Get the tides by mail.<p>Take the bridge.</p></article>""",
     "Spring tide\nThe quay is under water.\nIt will be dry by noon.\nTake the bridge."),
    ("""<div class="td-main"><p>The ferry stays in the harbour until the wind has turned to the west.</p></div>
     <div class="td-sidebar"><p>Tickets are sold at the kiosk, at the mill and in the post office.</p></div>
     <div class="elementor-footer"><p>This paper is printed on the island, twice a week, by hand.</p></div>""",
     "The ferry stays in the harbour until the wind has turned to the west."),
    ("""<table><tr><td class="sidebar"><ul><li>Maps<li>Tides</ul><td><h2>Fog</h2><p>No boat has left the bay since Friday,
     and nobody knows when the next one will.</table>""",
     "Fog\nNo boat has left the bay since Friday, and nobody knows when the next one will."),
    ("""<form action="/page"><div class="top"><h1>Salt</h1><p>The old salt works open again in June, with new pans and a new roof.</p>
     <p>Bring a hat.</p></div><form><p>Search this site</p></form></form>""",
     "Salt\nThe old salt works open again in June, with new pans and a new roof.\nBring a hat."),
    ("<article><p>Cut off &lt;here&gt;", "Cut off <here>"),
    ("<!-- never closed <article><p>Gone</p>", ""), ("<style>p{}</style>", ""), (None, ""), ("", ""),
]


def test_main_text(spark):
    rows = spark.createDataFrame(PAGES, "html string, text string").withColumn("found", main_text("html")).collect()
    assert [r.found for r in rows] == [r.text for r in rows]


@pytest.mark.parametrize("before", [
    "<select>" + "<option>Land" * 300 + "</select>",
    "<svg><title/><g>" + "<path d='M0 0'/><circle r=1 />" * 300 + "</g></svg>",
    "<svg/>",
    "<ul class=menu>" + "<li><a href=/>Page</a>" * 300 + "</ul>",
])
def test_text_after_many_elements_left_open(before):
    """Made-up pages; what was open before the article doesn't reach into it."""
    found = Blocks(f"<body>{before}<article><p>One two.</p></article><p>Three.</p>").found
    assert [(text, kind) for text, _, _, kind in found if text[:4] != "Page"] == [("One two.", "article"), ("Three.", "")]


@pytest.mark.parametrize("piece", ["<li>", "<td>", "<tr><td>", "<li><ul>", "<form>", "<form></form>", "<p ", "<!--", "<a b='", "<div>", "<", "&", "<script>", "</x>", "<i><div></x>", "<svg>"])
def test_broken_markup_takes_linear_time(piece):
    assert len(Blocks(piece * 50_000).found) <= 1


def plain_hits(text, items, size=13):
    """Every window against every place in the text."""
    def words(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for i in range(max(1, len(other) - size + 1) if other else 0):
            window = other[i:i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abcdé", k=rng.randrange(1, 30)))) for i in range(30)]
    items += [(2, "Another text; of one id"), (40, None), (41, "?!"), (None, "a b")]
    texts = [" ".join(rng.choices("abcdé", k=200)) for _ in range(20)] + [None, "", "...", "zz, ANOTHER text-of One\nid zz"]
    texts += ["é " * 30 + items[5][1].upper().replace("É", "é") + " zz" * 500]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usable = [(i, t) for i, t in items if i is not None]
    rows = documents.withColumn("f", benchmark_passages("text", benchmark)).withColumn("bad", is_contaminated("f")).collect()
    for row in rows:
        n, hit, found = plain_hits(row.text, usable)
        assert (row.f.n_words, row.f.n_hit, row.f["items"]) == (n, hit, found)
        assert row.bad == (hit > 0 and 20 * hit >= n)
        inside = [plain_hits(row.text[s.start:s.end], [])[0] for s in row.f.spans]
        assert sum(inside) == hit
    kept = without_benchmark_text(documents, benchmark)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.bad}


def test_windows_of_any_length():
    rng = random.Random(7)
    for _ in range(600):
        size, letters = rng.choice([1, 2, 3, 5, 8, 13]), "abc"[:rng.randrange(1, 4)]
        items = [(str(i), " ".join(rng.choices(letters, k=rng.randrange(30)))) for i in range(rng.randrange(6))]
        text = " ".join(rng.choices(letters + "z", k=rng.randrange(60)))
        assert Matcher(items, size).find(text)[:3] == plain_hits(text, items, size)


def test_too_large_a_benchmark_is_an_error(spark):
    with pytest.raises(ValueError, match="limit of 3"):
        benchmark_passages("text", spark.createDataFrame([(1, "four")], "item_id int, text string"), max_benchmark_bytes=3)


def test_preferences_share_a_prompt(spark):
    turns = "array<struct<role: string, text: string>>"
    # Made-up conversations: usual, missing, equal, one within the other, and null fields.
    pairs = [
        (1, [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no"), ("user", "?")]),
        (2, None, [("user", "a")]), (3, [("user", "a")], [("user", "a")]), (4, [], []),
        (5, [("user", None)], [("user", None), (None, "x")]),
    ]
    rows = format_preferences(spark.createDataFrame(pairs, f"prompt_id int, chosen {turns}, rejected {turns}")).collect()
    for row, (_, *talks) in zip(sorted(rows), pairs):
        common = 0
        while all(len(t or []) > common for t in talks) and talks[0][common] == talks[1][common]:
            common += 1
        assert row.common_turns == common
        for side, talk in zip((row.chosen, row.rejected), talks):
            whole = "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in talk or [])
            assert row.prompt + "".join(s.text for s in side) == whole
            trained = [s.text for s in side if s.trained]
            assert trained == [f"{t}<|im_end|>\n" for r, t in (talk or [])[common:] if r == "assistant"]
