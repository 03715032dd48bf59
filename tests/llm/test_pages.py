"""Main text of made-up web pages."""

import random

import pytest

from covewise.llm.pages import main_text, page_texts

LONG = "The harbour was quiet in the morning, and the boats that had been out all night came back with what they had."
MORE = "It was not until noon that the market opened, because the road to the village was still under water for a while."
NOTE = "We use cookies on this site so that we can see how you and all of our other readers use the pages that we have."

PAGES = [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy it now</div>"
     f"<article><h1>At sea</h1><p>{LONG}<p>So it went.</p><p><b>{MORE}<br>End</p></article><footer>&copy; 2020</footer>", f"At sea {LONG} So it went. {MORE} End"),
    (f"<body><div id='topMenu'><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></div><h1>At sea</h1><p>{LONG}</p><p>So it went.</p><p>{MORE}</p>"
     f"<div class='cookie-notice'><p>{NOTE}</p></div><div id=comments><p>{LONG}</p></div></body>", f"At sea {LONG} So it went. {MORE}"),
    (f"<form id=page><div class=sidebar><p>{NOTE}</p></div><main><header><h1>At sea</h1></header><p>{LONG}</p><aside>{NOTE}</aside><p>Caf&eacute; &amp; b&#228;r</p>"
     f"<section class=comments><article class=comment>{MORE}</article></section></main></form>", f"At sea {LONG} Café & bär"),
    (f"<p>{LONG}</p><div><p>{NOTE}</p></div>", f"{LONG} {NOTE}"),
    (f"<article><p>Just this.</p><ul><li><a href=1>One more story</a><li><a href=2>And another one</a></ul></article><p>{NOTE}</p>", "Just this."),
    ("<nav><a href=1>Home</a></nav><p>Only a few words</p>", "Only a few words"),
    ("<article>in<b>side</b> one\n\t block&nbsp;x<script>var a = '<p>no</p>';</script><!-- <p>no</p> --> y</article>", "inside one block x y"),
    ("<article><p>" + "海は静かで船は朝に戻った。" * 20 + "</p></article>", "海は静かで船は朝に戻った。" * 20),
    ("plain text only", "plain text only"),
    ("<p>a < b and 3 > 2 <![if x]>c<![endif]> &bogus; <", None),
    ("<ul>" * 3000 + "deep", "deep"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    got = main_text(html)
    assert text is None or got == text


def test_long_and_broken_pages_are_read_whole():
    rng = random.Random(1)
    words = " ".join(rng.choice(["the", "of", "sea", "a"]) for _ in range(300_000))
    assert main_text(f"<article><p>{words}</article>") == words
    bits = ["<p>", "</p>", "<div class=ad>", "</div>", "<article>", "</article>", "<", ">", "&", "<!--", "-->", "<![", "]>", "</", "<a href='", "x ", LONG, "<?", "<title>", "</title>"]
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choice(bits) for _ in range(rng.randint(1, 40)))), str)


def test_every_page_has_a_row(spark, tmp_path):
    rows = [(i, None if i % 5 == 0 else f"u{i}", html, "x") for i, (html, _) in enumerate(PAGES)] + [(None, None, PAGES[0][0], "x"), (0, None, PAGES[0][0], "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    want = sorted((str(i), str(u), main_text(h), len(main_text(h))) for i, u, h, _ in rows)
    assert sorted((str(r.page_id), str(r.url), r.text, r.n_chars) for r in got) == want
    assert page_texts(spark, str(tmp_path)).limit(0).count() == 0
