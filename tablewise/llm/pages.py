"""Main text of web pages, by the template that pages of a host share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewise.llm.common import read, stored

# Quotes count only after "=". What is not closed ends with the page, so that no place is tried twice.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
_BLOCK = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
           "tr": {"tr"}, "option": {"option"}}
_HOLDERS = frozenset("article body div main section td".split())
# Elements, and words in class, id or role, that mark what is not the article.
_ASIDE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template"
    " textarea title".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share"
    r"|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


Run = tuple[str, int, bool, str, tuple[tuple[str, str, bool, int], ...]]


def page_runs(html: str) -> list[Run]:
    """The text runs of a page's body, each with whether it is an aside. Names can
    mislead: if they leave a page without any text, an element that holds most of it
    is taken for its body, such as a form around everything or a section called
    "social-science"."""
    opened: frozenset[int] = frozenset()
    while True:
        found, held, total = [], Counter(), 0
        for path, block, aside, text, around in runs(html, opened):
            if around and (around[-1][0] in _RAW or around[-1][0] == "head"):
                continue
            found.append((path, block, aside, text, tuple(around)))
            if aside:
                tag, _, _, begin = next(e for e in around if e[2])
                size = len(text.strip())
                total += size
                if tag == "form" or tag not in _ASIDE_TAGS and tag != "header":
                    held[begin] += size
        if any(r[3].strip() for r in found if not r[2]) or not held:
            return found
        begin, size = held.most_common(1)[0]
        if 2 * size <= total:
            return found
        opened |= {begin}


def runs(html: str, opened: frozenset[int] = frozenset()) -> Iterator[Run]:
    """The text runs of a page: ``(path, block, aside, text, elements)``. The path
    names the open elements with their classes, the block counts the blocks so
    far, and ``aside`` tells that some open element is not part of an article.
    Elements that begin at a place in ``opened`` are no aside of their own."""
    open_: list[tuple[str, str, bool, int]] = []  # tag, path, aside, where it begins
    block, at, size = 0, 0, len(html)
    while at < size:
        found = _MARKUP.search(html, at)
        end = found.start() if found else size
        if end > at:
            path, aside = (open_[-1][1], open_[-1][2]) if open_ else ("", False)
            yield path, block, aside, unescape(html[at:end]), open_
        if not found:
            return
        at = found.end()
        closing, tag, rest = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in _BLOCK:
            block += 1
        if tag == "br":
            yield (open_[-1][1] if open_ else ""), block, bool(open_) and open_[-1][2], " ", open_
        if closing:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
            continue
        if tag in _VOID or rest.endswith("/"):
            continue
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in _CLOSES.get(tag, ()):
                del open_[i:]
                break
            if open_[i][0] in ("table", "ul", "ol", "dl", "article", "section", "div", "body"):
                break
        parent, aside = (open_[-1][1], open_[-1][2]) if open_ else ("", False)
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(rest))
        aside = aside or at not in opened and (
            tag in _ASIDE_TAGS or (tag not in ("html", "body", "article", "main") and bool(_ASIDE_WORDS.search(names)))
            or (tag == "header" and not re.search(r"/(?:article|main)\b", parent)))
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else size
        open_.append((tag, f"{parent}/{tag}" + (f".{names.replace('/', '')}" if names else ""), aside, at))


def _name(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\0{text}") - 2 ** 63


def _may_hold_article(path: str) -> bool:
    """Whether an element can be the article's. Parts of an ``article`` can't, and of a
    ``main`` only an ``article`` can: what pages share in there belongs to the text."""
    *around, tag = [part.partition(".")[0] for part in path.split("/")]
    return tag in _HOLDERS and "article" not in around and ("main" not in around or tag == "article")


def page_tokens(found: list[Run]) -> list[tuple[int, int, int]]:
    """The tokens of a page in order: every element that holds text, named by its path,
    and every text run, named by its path and words. Each comes with the place where
    the element begins (-1 for text) and the number of its first run."""
    tokens, seen = [], set()
    for i, (path, _, _, text, around) in enumerate(found):
        text = " ".join(text.split())
        if text:
            for _, outer, _, begin in around:
                if begin not in seen:
                    seen.add(begin)
                    tokens.append((_name(outer), begin, i))
            tokens.append((_name(path, text), -1, i))
    return tokens


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each token stands on each page, the sum of its places there, and by how
    many characters the article text in it exceeds that around it. Token 0 counts pages."""
    for batch in batches:
        out = []
        for host, html in zip(batch["host"], batch["html"]):
            found = page_runs(html)
            held, total = Counter(), 0
            for _, _, aside, text, around in found:
                if not aside and (size := len(text.strip())):
                    total += size
                    for element in around:
                        held[element[3]] += size
            if not total:
                continue
            tokens = page_tokens(found)
            page = xxhash.xxh64_intdigest(np.array([t[0] for t in tokens], np.int64).tobytes()) - 2 ** 63
            counts: dict[int, list[int]] = {0: [1, 0, 0]}
            for place, (name, begin, _) in enumerate(tokens):
                count = counts.setdefault(name, [0, 0, 0])
                count[0] += 1
                count[1] += place
                count[2] += 2 * held[begin] - total if begin >= 0 else -1
            out += [(host, page, name, *count) for name, count in counts.items()]
        yield pd.DataFrame(out, columns=["host", "page", "token", "times", "places", "more"])


class Template:
    """The equivalence classes of a host's tokens, those on most pages first, each with
    its tokens in page order, and the elements that hold most of the article text."""

    def __init__(self, classes=None, holders=None):
        self.place = {int(token): (number, i, len(tokens)) for number, tokens in enumerate(classes if classes is not None else [])
                      for i, token in enumerate(tokens)}
        self.holders = {int(token) for token in holders} if holders is not None else set()

    def fit(self, names: list[int]) -> set[int]:
        """The tokens of a page that are the template's. A class is valid on the page if its
        tokens come in the class's order, once or over and over. Paths nest the tokens of
        valid classes in each other; a class that crosses another is divided there."""
        following: dict[int, int] = {}  # which token of a class comes next
        wrong: set[int] = set()
        for name in names:
            if name in self.place:
                number, i, size = self.place[name]
                if following.get(number, 0) != i:
                    wrong.add(number)
                following[number] = (i + 1) % size
        wrong.update(number for number, i in following.items() if i)
        return {name for name in names if name in self.place and self.place[name][0] not in wrong}


def main_text(html: str | None, template: Template, keep_shared: bool = True) -> str:
    """The blocks of a page's article, one to a line. Text that is neither the template's
    nor an aside fills the template's slots. The article is the innermost element of
    the template around all filled slots, among those that hold most of the text on
    the host's pages; without one, it is all text that is no aside."""
    found = page_runs(html or "")
    fixed: set[int] = set()
    element = None
    if template.place:
        tokens = page_tokens(found)
        fixed = template.fit([name for name, _, _ in tokens])
        filled = [i for name, begin, i in tokens if begin < 0 and name not in fixed and not found[i][2]]
        if filled:
            last = {begin for _, _, _, begin in found[filled[-1]][4]}
            element = next((begin for _, path, _, begin in reversed(found[filled[0]][4])
                            if begin in last and (name := _name(path)) in fixed and name in template.holders
                            and _may_hold_article(path)), None)
    blocks: dict[int, list[str]] = {}
    own = set()
    for path, block, aside, text, around in found:
        if aside or element is not None and all(begin != element for _, _, _, begin in around):
            continue
        blocks.setdefault(block, []).append(text)
        if (words := " ".join(text.split())) and (keep_shared or _name(path, words) not in fixed):
            own.add(block)
    lines = {block: " ".join("".join(parts).split()) for block, parts in blocks.items()}
    return "\n".join(line for block, line in lines.items() if line and (block in own or not own))


def host_templates(pages: DataFrame, least_pages: int, share: float) -> DataFrame:
    """``classes`` and ``holders`` of each ``host`` from its pages' ``html``.

    Tokens belong to one class if they stand equally often on every page of the host.
    To tell, each token's counts on all pages are folded into one number, so no task
    needs all pages of a host. Copies of a page count once. Tokens on fewer than
    ``share`` of the pages, and classes of a single token, are no template, so a
    template is no longer than a few pages."""
    seen = pages.mapInPandas(_occurrences, "host string, page bigint, token bigint, times bigint, places bigint, more bigint").distinct()
    tokens = stored(seen.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("places").alias("places"),
        ((F.sum("more") >= 0) & (F.max("times") == 1)).alias("holder")).where(F.col("pages") >= least_pages), "page-tokens")
    totals = tokens.where("token = 0").select("host", F.col("pages").alias("of"))
    classes = (tokens.where("token != 0").join(totals, "host").where(F.col("pages") >= share * F.col("of"))
               .groupBy("host", "pages", "vector")
               .agg(F.sort_array(F.collect_list(F.struct("places", "token"))).alias("tokens"),
                    F.collect_list(F.when(F.col("holder"), F.col("token"))).alias("holders"))
               .where(F.size("tokens") > 1))
    nested = F.sort_array(F.collect_list(F.struct((-F.col("pages")).alias("order"), "vector", F.col("tokens.token").alias("tokens"))))
    return classes.groupBy("host").agg(nested["tokens"].alias("classes"), F.flatten(F.collect_list("holders")).alias("holders"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", least_pages: int = 3,
                      share: float = 0.5, keep_shared: bool = False) -> DataFrame:
    """``pages`` with the column ``text``: the article of each page, without menus,
    headers, footers, sidebars, notices, adverts, forms and comments.

    The pages of a host show its template: elements and texts that stand equally
    often on each of its pages form a class, and classes nest in each other. What a
    page has between them fills the slots. Its article is the innermost element of
    the template around all filled slots that are no aside by their tags and names,
    so the text left out around it is the template's.

    With ``keep_shared`` the article is kept whole. Otherwise blocks of it that are the
    template's are left out, unless the page has no others.

    Pages of hosts with fewer than ``least_pages`` different pages, or without a URL, are
    read by their elements alone. A null page has an empty text. An existing column
    ``text`` is replaced.

    The templates are stored first. So Spark knows their size: small ones are sent to
    the pages, which then stay where they are, and otherwise the join splits large hosts.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1))
    rows = pages.where(F.col(html_col).isNotNull()).select(host.alias("host"), F.col(html_col).alias("html")).where("host != ''")
    templates = stored(host_templates(rows, least_pages, share), "page-templates")

    @F.pandas_udf("string")
    def text(html: pd.Series, hosts: pd.Series, classes: pd.Series, holders: pd.Series) -> pd.Series:
        known: dict[str, Template] = {}
        out = []
        for page, name, *template in zip(html, hosts, classes, holders):
            if name not in known:
                known[name] = Template(*template)
            out.append(main_text(page, known[name], keep_shared))
        return pd.Series(out, dtype=object)

    joined = pages.withColumn("_host", host).join(templates.toDF("_of", "_classes", "_holders"), F.col("_host") == F.col("_of"), "left")
    return (joined.withColumn("text", text(F.col(html_col), F.col("_host"), F.col("_classes"), F.col("_holders")))
            .drop("_host", "_of", "_classes", "_holders"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read(spark, data_dir, "pages"), keep_shared=True).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
