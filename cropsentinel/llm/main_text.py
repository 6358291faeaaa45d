"""The main text of web pages, chosen by boosted trees over the page's elements.

A page is read into a tree of block elements.  Boosted trees score each one
from the text density of its subtree, its links, its attribute words, its depth
and its siblings.  The choice is then made for the whole tree at once: an
element can only stay if its parent stays, and among such choices the one with
the largest total score wins, so no paragraph is kept inside a dropped menu.

The trees learn from a bounded sample of pages whose own markup names the
article by its tag.  Where no page of the sample does, they learn from what
class, id and role words say, and from text density.  Every element is learned
three times: as it is, without what its tag and attributes say, and with the
shape of another.  So names decide where a page has them, and pages without
names are judged by their shape.

Scripts, styles and comments never count as text.  A null, empty or textless
page gives the empty text.  A page cut off in the middle is read to its end.
Repeated rows are read alike; columns besides those named are not read.
"""

from __future__ import annotations

import html as markup
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.llm.boosting import BoostedTrees, fit_boosted_trees
from cropsentinel.llm.samples import bounded_sample
from cropsentinel.session import table_path

#: Pages that the trees are fitted to, at most.
TRAIN_ROWS = 1_000

#: Characters from which a part without a heading counts as prose.
PROSE = 200

#: Elements whose content is not text of the page.
UNREAD = frozenset(
    "script style title textarea noscript iframe template svg select audio video canvas annotation annotation-xml".split()
)
#: Those of them that a page cut off in the middle leaves open to its end; others without an end have no content.
RAW = frozenset("script style title textarea iframe".split())
#: Elements that run inside a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr object param embed "
    # Formulas and their parts.
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the article: menus, headers, footers, sidebars and forms.
AROUND = frozenset("nav header footer aside form menu dialog button fieldset".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that are a part of an article, however long.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption".split())
#: Words in class, id and role that name parts around an article, and the article itself.
AROUND_WORDS = frozenset(
    "ad ads adv advert adverts advertisement banner sponsor sponsored promo cookie cookies consent gdpr notice alert "
    "sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer header masthead topbar comment comments "
    "reply replies discussion disqus share sharing social related recommended newsletter subscribe signup login search "
    "popup modal overlay widget toolbar pagination pager tags hidden copyright legal contentinfo complementary "
    "partner partners affiliate adsense doubleclick criteo outbrain taboola".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies disqus".split())
#: Those of the words around an article that its own chapters are also called in ids, to link to them.
TOPIC_WORDS = frozenset(
    "alert notice banner discussion social share sharing related recommended search hidden copyright legal tags menu "
    "navigation consent partner partners affiliate promo".split()
)
ARTICLE_WORDS = frozenset("article content main post entry story body text".split())
#: An open element that ends where one of these begins.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?]?[a-zA-Z][^>]*+(?:>|\Z)|<[!?][^>]*+>""",
    re.S,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HEADING = re.compile(r"h[1-6]")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the texts between their tags."""

    tag: list[str] = field(default_factory=lambda: ["body"])
    parent: list[int] = field(default_factory=lambda: [-1])
    around: list[int] = field(default_factory=lambda: [0])
    named: list[int] = field(default_factory=lambda: [0])
    topic: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def attribute_words(tag: str, attributes: str) -> tuple[int, int, int]:
    """How many words in class, id and role name parts around an article, the article, and either.

    The last are topic words in ids.  The id of a heading names what the
    heading is about, so it only counts if it announces reader comments.
    """
    if not attributes.strip(" /"):
        return 0, 0, 0
    words: dict[bool, set[str]] = {False: set(), True: set()}
    for kind, a, b, c in _NAMES.findall(attributes):
        words[kind.lower() == "id"].update(w.lower() for w in _WORD.findall(a or b or c))
    ids = words[True]
    if _HEADING.fullmatch(tag):
        ids = ids if ids <= COMMENT_WORDS else set()
    around = (words[False] & AROUND_WORDS) | (ids & AROUND_WORDS - TOPIC_WORDS)
    hidden = bool(_HIDDEN.search(attributes))
    return len(around) + hidden, len((words[False] | ids) & ARTICLE_WORDS), len(ids & TOPIC_WORDS)


def read_page(text: str | None) -> Page:
    """Read the elements and texts of a page, whatever its faults."""
    page, text = Page(), text or ""
    open_nodes, pieces, place, links = [0], [], 0, 0

    def add(piece: str) -> None:
        if piece:
            piece = markup.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if links > 0:
                page.linked[open_nodes[-1]] += len(piece)

    def close_block() -> None:
        joined = " ".join("".join(pieces).split())
        if joined:
            page.blocks.append((open_nodes[-1], joined))
        pieces.clear()

    while True:
        found = _TAG.search(text, place)
        add(text[place:found.start()] if found else text[place:])
        if not found:
            break
        place = found.end()
        ending, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if ending else 1
            elif name == "br":
                pieces.append(" ")
            continue
        if name in UNREAD:
            if not ending and not attributes.endswith("/"):
                end = re.compile(rf"</{name}[^>]*>", re.I).search(text, place)
                place = end.end() if end else len(text) if name in RAW else place
            continue
        close_block()
        links = 0
        if ending:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if page.tag[open_nodes[depth]] == name:
                    del open_nodes[depth:]
                    break
        elif name not in VOID and name not in ("html", "head", "body"):
            if page.tag[open_nodes[-1]] == "p" or name in ENDS_BEFORE.get(page.tag[open_nodes[-1]], ()):
                open_nodes.pop()
            around, named, topic = attribute_words(name, attributes)
            within = page.tag[open_nodes[-1]] in ARTICLE
            page.tag.append(name)
            page.parent.append(open_nodes[-1])
            page.around.append(around + (name in AROUND and not (name == "header" and within)))
            page.named.append(named + 2 * (name in ARTICLE))
            page.topic.append(topic)
            page.linked.append(0)
            open_nodes.append(len(page.tag) - 1)
    close_block()
    return page


def regions(page: Page) -> list[int]:
    """What the markup says of each element: 1 in the article, -1 in a part around it, 0 nothing.

    A part around the article holds nothing of it.  An element with most of
    the page's text and its title is no such part, whatever its name: some
    pages stand in a form as a whole.  Nor is a chapter of the article whose id
    is a topic word: it has a heading or prose, and less than half of it is links.
    """
    size = len(page.tag)
    chars, title = [0] * size, [t in ARTICLE or t == "h1" for t in page.tag]
    linked, headed = list(page.linked), [bool(_HEADING.fullmatch(t)) for t in page.tag]
    for node, text in page.blocks:
        chars[node] += len(text)
    for node in range(size - 1, 0, -1):
        chars[page.parent[node]] += chars[node]
        title[page.parent[node]] |= title[node]
        linked[page.parent[node]] += linked[node]
        headed[page.parent[node]] |= headed[node]
    region, inside = [0] * size, [False] * size
    for node in range(1, size):
        above, within = region[page.parent[node]], inside[page.parent[node]]
        inside[node] = within or page.named[node] > 0
        chapter = within and 2 * linked[node] < chars[node] and (headed[node] or chars[node] >= PROSE)
        around = (page.around[node] or page.topic[node] and not chapter) and not (title[node] and 2 * chars[node] > chars[0])
        region[node] = -1 if above < 0 or around else max(above, int(page.tag[node] in ARTICLE))
    return region


def element_features(page: Page) -> np.ndarray:
    """One row per element; the first HINTS columns are what tags and attributes say."""
    size = len(page.tag)
    chars, linked, below = [0] * size, list(page.linked), [1] * size
    for node, text in page.blocks:
        chars[node] += len(text)
    start, seen = list(chars), 0
    for node in range(size):
        start[node], seen = seen, seen + chars[node]
    children: dict[tuple[int, str], int] = {}
    for node in range(size - 1, 0, -1):
        above = page.parent[node]
        chars[above] += chars[node]
        linked[above] += linked[node]
        below[above] += below[node]
        key = above, page.tag[node]
        children[key] = children.get(key, 0) + 1
    total, rows, depth, region = max(chars[0], 1), [], [0] * size, regions(page)
    for node in range(size):
        above, length = page.parent[node], chars[node]
        depth[node] = depth[above] + 1 if node else 0
        rows.append((
            region[node], page.named[node], depth[node], length, linked[node] / max(length, 1),
            length / below[node], length / total, length / max(chars[above], 1) if node else 1.0,
            children.get((above, page.tag[node]), 1), start[node] / total,
        ))
    return np.array(rows, np.float64)


HINTS = 2


def markup_labels(page: Page) -> np.ndarray | None:
    """1 for elements that hold text of the article by the page's own markup; None if it names no article."""
    region, label = regions(page), np.zeros(len(page.tag))
    for node, _ in page.blocks:
        label[node] = region[node] > 0
    for node in range(len(label) - 1, 0, -1):
        label[page.parent[node]] = max(label[page.parent[node]], label[node])
    return label if label[0] else None


def density_labels(page: Page) -> np.ndarray | None:
    """1 for elements that seem to hold text of the article; None if all text is in links or around an article.

    Plain blocks are those outside the parts around an article with less than
    half of their text in links.  The article is what class, id and role words
    name, if that holds half of the plain text, and else the smallest element
    that does and is no single paragraph.
    """
    size = len(page.tag)
    region, chars = regions(page), [0] * size
    for node, text in page.blocks:
        chars[node] += len(text)
    plain = [n if region[i] >= 0 and 2 * page.linked[i] < n else 0 for i, n in enumerate(chars)]
    if not any(plain):
        return None
    inside, below = [False] * size, list(plain)
    for node in range(1, size):
        inside[node] = inside[page.parent[node]] or page.named[node] > 0
    for node in range(size - 1, 0, -1):
        below[page.parent[node]] += below[node]
    if 2 * sum(n for n, named in zip(plain, inside) if named) < below[0]:
        # Elements follow their parents, so the last one that holds half is the smallest.
        above = {0, *page.parent}
        article = max(
            node for node in range(size)
            if 2 * below[node] >= below[0] and page.tag[node] not in PARAGRAPHS and (node in above or page.tag[node] == "td")
        )
        inside = [False] * size
        for node in range(article, size):
            inside[node] = node == article or inside[page.parent[node]]
    label = np.array([float(n > 0 and named) for n, named in zip(plain, inside)])
    for node in range(size - 1, 0, -1):
        label[page.parent[node]] = max(label[page.parent[node]], label[node])
    return label


def choose_elements(page: Page, scores: np.ndarray) -> list[bool]:
    """The elements that stay: the best total score with no element kept without its parent."""
    best = scores.tolist()
    for node in range(len(best) - 1, 0, -1):
        if best[node] > 0:
            best[page.parent[node]] += best[node]
    stays = [True] * len(best)
    for node in range(1, len(best)):
        stays[node] = stays[page.parent[node]] and best[node] > 0
    return stays


def fit_element_trees(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      train_rows: int = TRAIN_ROWS) -> BoostedTrees:
    """Fit to the elements of at most ``train_rows`` pages."""
    chosen = bounded_sample(pages.select(F.col(id_col).alias("page_id")), train_rows, "page_id").distinct()
    # At most ``train_rows`` ids go to the pages, so that no page is shuffled.
    sample = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html")).join(
        F.broadcast(chosen), "page_id", "left_semi"
    )

    def learn(ids, texts):
        found = []
        for text in texts:
            page = read_page(text)
            labels = markup_labels(page)
            tagged = labels is not None
            if not tagged:
                labels = density_labels(page)
            if labels is not None:
                found.append((tagged, np.column_stack([labels, element_features(page)]).tobytes()))
        return [[x[0] for x in found], [x[1] for x in found]]

    learned = map_columns(sample, lambda: learn, "tagged boolean, rows binary").collect()
    tagged = any(r.tagged for r in learned)
    rows = [np.frombuffer(r.rows, np.float64) for r in learned if r.tagged == tagged]
    width = 1 + element_features(Page()).shape[1]
    known = np.concatenate([*rows, np.zeros(0)]).reshape(-1, width)
    unnamed, shapeless = known.copy(), known.copy()
    unnamed[:, 1:1 + HINTS] = 0
    shapeless[:, 1 + HINTS:] = np.random.default_rng(2).permutation(known[:, 1 + HINTS:])
    rows = np.concatenate([known, unnamed, shapeless])
    # The more the markup speaks for the article, the higher the score.
    return fit_boosted_trees(rows[:, 1:], rows[:, 0], trees=30, depth=4, rate=0.3, monotonic={0: 1, 1: 1})


def extract_texts(texts: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, an empty line between them."""
    pages = [read_page(t) for t in texts]
    p = np.clip(trees.probability(np.concatenate([element_features(x) for x in pages])), 1e-6, 1 - 1e-6)
    scores, first, found = np.log(p / (1 - p)), 0, []
    for page in pages:
        stays = choose_elements(page, scores[first:first + len(page.tag)])
        first += len(page.tag)
        found.append("\n\n".join([text for node, text in page.blocks if stays[node]]))
    return found


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      train_rows: int = TRAIN_ROWS) -> DataFrame:
    """One row per page: page_id, url and text."""
    trees = fit_element_trees(pages, id_col, html_col, train_rows)
    extract = lambda ids, urls, texts: [ids, urls, extract_texts(texts, trees) if texts else []]
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_columns(rows, lambda: extract, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    texts = extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
