import pyarrow as pa

from textmatrix.llm import page_streams
from textmatrix.llm.html_blocks import parse

# Synthetic test data: empty and duplicate pages, line breaks, and text resembling special tokens.
HTML = [
    "",
    "<p>a b<nav>c</nav>",
    "<p>a b<nav>c</nav>",
    "<p>&lt;|&gt; &lt;p&gt; x<p>&lt;end&gt;",
    '<pre>é\n"q"\\n&#10;\u2028\x85\x00 z</pre>',
]


def parse_distinct_pages(html_pages):
    placeholders = [""] * len(html_pages)
    columns = {
        "page_id": range(len(html_pages)),
        "url": placeholders,
        "host": placeholders,
        "html": html_pages,
    }
    parsed = pa.Table.from_batches(
        page_streams.parse_batches([pa.record_batch(columns)])
    )
    return list(page_streams.distinct_pages(parsed).values())


def test_stored_pages_decode_to_distinct_parsed_pages():
    assert [page.decode() for page in parse_distinct_pages(HTML)] == list(
        map(parse, dict.fromkeys(HTML))
    )


def test_builds_stream_without_decoding_markup(monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(page_streams.json, "loads")
        stream = page_streams.concatenate(parse_distinct_pages(HTML[:4]))
    words = stream.words.distinct.take(stream.words.codes)
    assert words.filter(stream.is_word).to_pylist() == "a b c <|> <p> x <end>".split()
    assert stream.page[stream.is_edge].tolist() == [0, 1, 1, 1, 2, 2]
