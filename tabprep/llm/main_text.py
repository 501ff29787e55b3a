"""The main text of web pages by two passes of rules over their blocks.

The first pass decides blocks by length, link density and stop-word density,
and drops page furniture. Names such as ``sidebar`` and forms are only evidence of
furniture: around nearly all of a page's running text they say nothing. The second
pass gives the undecided blocks the label of what stands around them: in an article
that of its other blocks, elsewhere that of the nearest decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his i if in into is it
    its more not of on or our she so than that the their them there they this to was we were what when which
    who will with you your
    aber als am auch auf aus bei bin bis das dem den der des die dies durch ein eine einem einen einer es
    für hat ich ihr im ist mit nach nicht noch nur oder sein sich sie sind so um und uns von vor war wie wir
    zu zum zur über
    au aux avec ce ces comme dans de des du elle en est et être il ils je la le les leur lui mais même ne
    nous on ou par pas plus pour qu que qui sa sans se ses son sont sur un une vous à été
    al como con cuando del desde donde el ella entre era es esta este fue ha hasta hay la las lo los más me
    muy no nos o para pero por que se ser si sin sobre son su sus también un una y ya""".split()
)

SKIPPED = frozenset(
    "script style noscript template svg math iframe object head title select option button textarea".split()
)
FORMS = frozenset(["form", "fieldset"])
FURNITURE = frozenset("nav footer aside menu dialog".split())
# What a head may hold; anything else opens the body.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
CONTENT = frozenset(["article", "main"])
BLOCKS = frozenset(
    """address blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html
    legend li ol p pre section summary table tbody td tfoot th thead tr ul""".split()
) | FURNITURE | FORMS | CONTENT | {"header"}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words of class, id and role attributes that mark page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|login|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|"
    r"promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)

# Those that also mark a few words inside a paragraph.
ADVERT_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|promo\w*|sponsor\w*)(?=$|[\s_-])", re.IGNORECASE)

NEARLY_ALL = 0.9  # of a page's running text
SHORT = 70  # characters; shorter blocks are left to what stands around them
LINKS_HIGH = 0.5
STOPS_HIGH = 0.2  # running text
STOPS_LOW = 0.05  # lists of names, numbers or keywords
TELLING = 40  # words; a shorter paragraph may lack stop words by chance
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    furniture: bool = False
    marks: tuple[int, ...] = ()  # numbers of the elements around it whose name or form hints at furniture
    content: int = 0  # number of the innermost article or main element, 0 outside
    heading: bool = False
    text: str = ""
    good: bool | None = None


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text with what the markup around them says."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, tuple[int, ...], int]] = []  # tag, furniture, marks, content
        self.contents = self.marks = 0
        self.advert: list[str] = []  # open tags of an advert inside a block
        self.skipped: list[str] = []
        self.links = 0
        self.current = Block()

    def cut(self):
        if self.current.parts:
            self.blocks.append(self.current)
        tag, furniture, marks, content = self.open[-1] if self.open else ("", False, (), 0)
        self.current = Block(furniture=furniture, marks=marks, content=content, heading=tag in HEADINGS)

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.skipped == ["head"] and tag not in IN_HEAD):
            self.skipped.clear()  # an unclosed head ends here
        if self.skipped:
            if tag in SKIPPED:
                self.skipped.append(tag)
            return
        if tag in SKIPPED:
            self.skipped.append(tag)
            return
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.current.parts.append(" ")
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag not in BLOCKS:
            if tag not in VOID and (self.advert or (names and ADVERT_NAMES.search(names))):
                self.advert.append(tag)
            return
        named = tag not in ("html", "body", *CONTENT) and (tag in FORMS or bool(FURNITURE_NAMES.search(names)))
        if named:
            self.marks += 1
        if tag not in VOID and tag != "p":
            _, furniture, marks, content = self.open[-1] if self.open else ("", False, (), 0)
            furniture = (
                furniture
                or tag in FURNITURE
                or (tag == "header" and not content)
                or any(k == "hidden" for k, _ in attrs)
            )
            if named:
                marks = (*marks, self.marks)
            if tag in CONTENT:
                self.contents += 1
                content = self.contents
            self.open.append((tag, furniture, marks, content))
        self.cut()
        if named and tag == "p":  # a paragraph ends with its block
            self.current.marks = (*self.current.marks, self.marks)

    def handle_endtag(self, tag):
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in self.advert:
            while self.advert.pop() != tag:
                pass
        if tag not in BLOCKS:
            return
        self.advert.clear()
        if any(t == tag for t, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass
        self.cut()

    def handle_data(self, data):
        if not self.skipped and not self.advert:
            self.current.parts.append(data)
            if self.links:
                self.current.link_chars += len(data)


def _settle_marks(blocks: list[Block]) -> None:
    """Marked blocks are furniture, unless the marked element holds nearly all running text."""
    unlinked = [b for b in blocks if not b.furniture and b.link_chars <= LINKS_HIGH * len(b.text)]
    running = [b for b in unlinked if len(b.text) >= SHORT] or unlinked
    inside: Counter = Counter()
    for b in running:
        inside.update(dict.fromkeys(b.marks, len(b.text)))
    whole = sum(len(b.text) for b in running)
    wrappers = {m for m, n in inside.items() if n >= NEARLY_ALL * whole}
    # Beside an article, even a short one, long comments are comments.
    for b in unlinked:
        if b.content:
            wrappers &= set(b.marks)
    for b in blocks:
        b.furniture |= not wrappers.issuperset(b.marks)


def _settle_link_lists(blocks: list[Block]) -> None:
    """In an article, links under a heading belong to it; if it names furniture, both go."""
    under = None
    for b in blocks:
        if b.heading:
            under = b if b.content and not b.furniture else None
        elif b.link_chars <= LINKS_HIGH * len(b.text):
            under = None
        elif under is not None and b.content == under.content and not b.furniture:
            if FURNITURE_NAMES.search(under.text):
                under.good = False
            else:
                b.good = None


def _first_pass(blocks: list[Block]) -> None:
    long, stops, words = [], [], []
    for b in blocks:
        if b.furniture or b.link_chars > LINKS_HIGH * len(b.text):
            b.good = False
        elif len(b.text) >= SHORT:
            found = b.text.lower().split()
            long.append(b)
            stops.append(sum(w in STOP_WORDS for w in found))
            words.append(len(found))
    # Stop words say nothing about a page in a language that has none listed.
    listed = sum(stops) >= STOPS_HIGH * sum(words)
    for b, n_stops, n_words in zip(long, stops, words):
        if not listed or n_stops >= STOPS_HIGH * n_words:
            b.good = True
        elif n_words >= TELLING and n_stops < STOPS_LOW * n_words:
            b.good = False


def _second_pass(blocks: list[Block]) -> None:
    """Undecided blocks take the label of what stands around them; furniture has no say."""
    open_blocks = [b for b in blocks if not b.furniture]
    first_good: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if b.good:
            first_good.setdefault(b.content, i)
    if not first_good:
        # Short blocks are all the text there is.
        for b in open_blocks:
            b.good = b.good is None
        return
    settled = {b.content for b in open_blocks if b.good is not None}
    marked = {b.content for b in open_blocks if b.content}
    # Where the text stands outside of several marked elements, these are teasers.
    marks_count = len(marked) == 1 or any(first_good.keys() & marked)
    decided = [i for i, b in enumerate(blocks) if b.good is not None and not b.furniture and not b.content]
    labels = [blocks[i].good for i in decided]
    after = 0
    for i, b in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if b.content and b.heading and not b.furniture and i < first_good.get(b.content, 0):
            b.good = True  # the title of an article often links to it
        if b.good is not None:
            continue
        if b.content:
            b.good = b.content in first_good or (b.content not in settled and marks_count)
            continue
        near = []
        if after:
            near.append((i - decided[after - 1], not labels[after - 1]))
        if after < len(decided):
            near.append((decided[after] - i, not labels[after]))
        b.good = bool(near) and not min(near)[1]


def main_text(html: str) -> str:
    """The page's main text: one line per block, white space inside a block as one space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    blocks = []
    for b in parser.blocks:
        b.text = " ".join("".join(b.parts).split())
        if b.text:
            blocks.append(b)
    _settle_marks(blocks)
    _first_pass(blocks)
    _settle_link_lists(blocks)
    _second_pass(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_main_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` in code points for every page.

    A null or empty page has an empty text; null ids and addresses stay null;
    repeated rows are extracted each; other columns are ignored.
    """

    def extract(batches):
        for batch, texts in text_slices(batches, "html"):
            found = [main_text(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(found, pa.string()),
                    pa.array([len(t) for t in found], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        F.col(html).cast("string").alias("html"),
    )
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
