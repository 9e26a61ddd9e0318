"""Main text of web pages, by what the pages of a site have in common.

The pages of a host are laid over each other: each branch of their markup, named
by its path of containers, is seen on many pages. A branch that looks alike and
says the same everywhere is part of the site, not of the article. Its importance
is the entropy of its presentation (the sequence of block tags in it) and of its
content over the pages; branches of low importance are removed from each page.
Tags of menus, forms and the like go at once. Parts whose class only names them
so go too, unless the site's pages show that they differ like articles do.
"""

from __future__ import annotations

import hashlib
import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

# Branches of less importance (0 to 1) are removed ...
IMPORTANCE = 0.2
# ... if they are seen on at least this many different pages of the host.
PAGES = 4
# Weight of content against presentation, for each distinct presentation of a branch.
DECAY = 0.9
# A branch named as noise stays if it looks as varied as this many equally common presentations.
VARIED = 3.5
# Tables of overruled branches up to this many hosts are broadcast.
BROADCAST_ROWS = 500_000

RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "select"}
NOISE = {"nav", "aside", "footer", "header", "menu", "dialog", "button"}
CONTAINERS = NOISE | {"form", "html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "blockquote", "figure", "details"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "hr", "address", "figcaption", "caption", "summary", "head"}
# Names of parts that mostly repeat over a site, so that its pages can tell if the name misleads.
NOISE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs cookie cookies footer header menu nav navbar navigation newsletter notice pagination "
    "popup share sharing sidebar social subscribe toolbar widget".split()
)
# Names of parts that differ from page to page as articles do, so that only the name tells them apart.
FOREIGN_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments promo promotion related respond sponsor sponsored".split()
)
# Their ids are mostly anchors, named after what the text is about.
ANCHORED = {"section", "h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "figure", "table", "tr", "td", "th"}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """``path``: its containers; ``named``: it is noise by its name, or by that of a container."""

    path: str
    tag: str
    text: str
    named: bool


def _name_mark(tag: str, names: list[tuple[str, str]]) -> str:
    """Which kind of noise the whole words of an element's names say that it is: "noise", "foreign" or none."""
    words = {w for kind, value in names if kind != "id" or tag not in ANCHORED for w in value.split()}
    return "foreign" if words & FOREIGN_WORDS else "noise" if words & NOISE_WORDS else ""


def all_blocks(page: str) -> list[Block]:
    """The page's blocks in order, but for those in tags of noise and in parts foreign to the article.

    Inline tags and line breaks don't end a block. Tags that are never closed,
    or cut off at the end of the page, do no harm. The name of a container says
    nothing if an article or the main part turns out to be inside; only adverts,
    comments and the like that follow the first of these may hold articles of
    their own. A paragraph of an article belongs to it whatever its name. Forms are
    no part of the article, but for one that holds an article or all of the page's text.
    """
    # Of each open container: tag, path, whether it is noise by its tag, and the marks by name that hold in it.
    # A mark is a list, so that it can still be lifted for blocks already found.
    open_tags: list[tuple[str, str, bool, tuple[list[str], ...]]] = []
    found: list[tuple[str, str, str, tuple[list[str], ...]]] = []
    text: list[str] = []
    last_tag, leaf, leaf_marks, at, has_article = "", "", (), 0, False

    def finish() -> None:
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if whole:
                _, path, _, marks = open_tags[-1] if open_tags else ("", "", False, ())
                found.append((path + leaf, last_tag, whole, marks + leaf_marks))

    while True:
        token = _TOKEN.search(page, at)
        if not (open_tags and open_tags[-1][2]):
            text.append(page[at : token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        closing, tag, names = token.group(1), (token.group(2) or "").lower(), token.group(3)
        if tag in RAW:
            if not closing and not names.endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            text.append(" ") if text else None
        if tag not in BLOCKS:
            continue
        finish()
        last_tag, leaf, leaf_marks = f"/{tag}" if closing else tag, "", ()
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(names)] if names else []
        mark = _name_mark(tag, named) if named else ""
        step = f"/{tag}.{'.'.join(_WORD.findall(' '.join(value for _, value in named)))}"
        in_article = any(t[0] == "article" for t in open_tags)
        if tag not in CONTAINERS:
            mark = "" if in_article and tag == "p" else mark
            # A leaf that is noise by name is a branch of its own.
            leaf, leaf_marks = (step, ([mark],)) if mark else ("", ())
            continue
        _, path, noise, marks = open_tags[-1] if open_tags else ("", "", False, ())
        if tag in ("article", "main") and not noise:
            for m in marks:
                if m[0] != "foreign" or not has_article:
                    m[0] = ""
            has_article = True
        if mark and tag not in ("html", "body", "main", "article"):
            marks = (*marks, [mark])
        if tag == "form":
            marks = (*marks, ["form"])
        noise = noise or tag in NOISE and not (tag == "header" and in_article)
        open_tags.append((tag, path + step, noise, marks))
    finish()
    kinds = [{m[0] for m in marks} for *_, marks in found]
    foreign = {"foreign", "form"} if any("form" not in k for k in kinds) else {"foreign"}
    return [Block(path, tag, text, "noise" in k) for (path, tag, text, _), k in zip(found, kinds) if not k & foreign]


def blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks that are not noise by tag or name, in order: path of containers and text."""
    return [(b.path, b.text) for b in all_blocks(page) if not b.named]


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _branch(block: Block) -> int:
    """Hash of a block's path; a branch named as noise is another one than its like without the name."""
    return hash_text(block.path + "?" * block.named)


def _branches(pages: pa.Array) -> pa.Array:
    """Of each page: its branches with a hash of their presentation, and hashes and lengths of their contents."""
    out = []
    for page in pages.to_pylist():
        found: dict[int, list[Block]] = {}
        for block in all_blocks(page or ""):
            found.setdefault(_branch(block), []).append(block)
        out.append(
            [
                {
                    "path": path,
                    "named": branch[0].named,
                    # What an article says stays, though others say it too.
                    "judged": branch[0].named or "/article." not in branch[0].path,
                    "layout": hash_text(" ".join(b.tag for b in branch)),
                    "contents": [{"value": hash_text(t), "length": len(t)} for t in dict.fromkeys(b.text for b in branch)],
                }
                for path, branch in found.items()
            ]
        )
    contents = pa.list_(pa.struct({"value": pa.int64(), "length": pa.int64()}))
    return pa.array(out, pa.list_(pa.struct({"path": pa.int64(), "named": pa.bool_(), "judged": pa.bool_(), "layout": pa.int64(), "contents": contents})))


def _texts(pages: pa.Array, overruled: pa.Array) -> pa.Array:
    out = []
    for page, paths in zip(pages.to_pylist(), overruled.to_pylist()):
        found = all_blocks(page or "")
        other = set(paths or ())
        kept = [b.text for b in found if b.named == (_branch(b) in other)] if other else []
        out.append("\n".join(kept or [b.text for b in found if not b.named]))
    return pa.array(out, pa.string())


def site_noise(pages: DataFrame) -> DataFrame:
    """``host, overruled``: for each host, the branches (hashes of their paths) that its pages judge otherwise than their names.

    These are branches of low importance without a name of noise, and branches
    with such a name that vary in presentation and content. ``pages`` has
    ``host`` and ``html``. Pages of the same content count once. The entropy of a
    branch seen on m pages is taken to the base m, so it is 0 if all pages are
    alike and 1 if all differ; longer texts weigh more in that of the content. A
    branch is at least as important as its content.
    """
    branches = F.arrow_udf(_branches, "array<struct<path: bigint, named: boolean, judged: boolean, layout: bigint, contents: array<struct<value: bigint, length: bigint>>>>")
    seen = (
        pages.where("host is not null and html is not null")
        .select("host", branches("html").alias("branches"))
        .distinct()
        .select("host", F.explode("branches").alias("b"))
        .select("host", "b.*")
        .where("judged")
    )
    # Kind 0 counts the pages by presentation, kind 1 by content.
    layouts = F.array(F.struct(F.lit(0).alias("kind"), F.col("layout").alias("value"), F.lit(0).cast("long").alias("length")))
    contents = F.transform("contents", lambda c: F.struct(F.lit(1).alias("kind"), c["value"].alias("value"), c["length"].alias("length")))
    counted = (
        seen.select("host", "path", "named", F.explode(F.concat(layouts, contents)).alias("x"))
        .groupBy("host", "path", "named", "x.kind", "x.value", "x.length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    log = F.ln(F.col("n").cast("double"))
    by_layout = F.col("kind") == 0
    summed = counted.groupBy("host", "path", "named").agg(
        F.sum(F.when(by_layout, F.col("n"))).alias("m"),
        F.count_if(by_layout).alias("layouts"),
        F.sum(F.when(by_layout, F.col("n") * log)).alias("alike"),
        (F.sum(F.col("length") * F.col("n") * log) / F.sum(F.col("length") * F.col("n"))).alias("shared"),
    )
    base = F.ln(F.col("m").cast("double"))
    varied = base - F.col("alike") / F.col("m")
    content = 1 - F.col("shared") / base
    weight = F.pow(F.lit(DECAY), F.col("layouts"))
    importance = F.greatest(content, (1 - weight) * varied / base + weight * content)
    is_article = (F.exp(varied) >= VARIED) & (content >= IMPORTANCE)
    overruled = F.when(F.col("named"), is_article).otherwise(importance < IMPORTANCE)
    return summed.where(F.col("m") >= PAGES).where(overruled).groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("overruled"))


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``: the page's blocks that are part of its article, one line each.

    Character references are decoded and white space within a block becomes one
    space. A page whose every branch is common to its site keeps them all, as do
    pages without a host. A null or empty page gives an empty text.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))
    host = F.when(host != "", host)
    noise = site_noise(pages.select(host.alias("host"), F.col(page).alias("html"))).checkpoint()
    of_host = host == noise["host"]
    if noise.count() <= BROADCAST_ROWS:
        noise = F.broadcast(noise)
    text = F.arrow_udf(_texts, "string")(pages[page], noise["overruled"])
    return pages.join(noise, of_host, "left").select(*(pages[c] for c in pages.columns if c != "text"), text.alias("text"))
