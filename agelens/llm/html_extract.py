"""Extracts the main text of web pages by the template that pages of one host share."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.words import extended

PAGES = 100  # pages of a host, about, whose template is deduced together
FIXED = 3  # pages at least that must hold a token before it can belong to their template

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\s*/?(?:[^\s"'>/]+|"[^"]*"|'[^']*'|/))*)\s*>|</?[a-zA-Z][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"\d+")

# Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button".split())
# Elements that hold others and so give the page its structure.
CONTAINERS = frozenset("html body main article section div nav header footer aside form table ul ol dl figure details dialog".split())
# Inline elements do not end a block of text; every other tag does.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track wbr".split())  # these have no content
# Elements, and parts of class, id and role names, that mark a region as no part of the article.
ASIDE = frozenset("nav footer aside form dialog".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
                        "footer menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
                        "social sponsor sponsored subscribe toolbar widget".split())


# Elements that end where the next one of their group starts, and those that such an end never reaches beyond.
NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
SCOPES = frozenset("ul ol dl table".split())
# Parts of names such as has-sidebar or share-enabled, which tell what a container has and not what it is.
STATES = frozenset("disabled enabled has hide no show with without".split())

Token = tuple[tuple[str, ...], str | None]


def _marked(container: str) -> bool:
    """Whether a class, id or role name of a container marks it as no part of the article.

    Names of the whole page, and those that say what a container has, do not.
    """
    element, *names = container.split(" ")
    parts = [_PART.findall(name) for name in names if element not in ("html", "body", "main")]
    return any(not ASIDE_NAMES.isdisjoint(own) and STATES.isdisjoint(own) for own in parts)


def tokens(page: str) -> list[Token]:
    """A page as the containers that it opens and its blocks of text, in order.

    Each token has its chain of containers (name and class, id and role, with 0
    for every number). Its second part is the text of a block, or None where the
    last container opens. Other blocks, such as paragraphs, count as containers
    if their names mark them as no part of the article.
    """
    found, path, words, at = [], [], [], 0

    def close():
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append((tuple(path), text))
        words.clear()

    def leave(*names: str):
        for k in range(len(path) - 1, -1, -1):
            own = path[k].split(" ", 1)[0]
            if own in names:
                del path[k:]
                return
            if own in SCOPES and names[0] not in CONTAINERS:
                return

    while True:
        tag = _TAG.search(page, at)
        words.append(page[at: tag.start() if tag else len(page)])
        if tag is None:
            close()
            return found
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name in ("br", "img"):
                words.append(" ")
            continue
        close()
        if tag[1]:
            leave(name)
            continue
        if path and path[-1].startswith("p "):  # a paragraph ends where any block starts
            path.pop()
        if name in NEXT:
            leave(*NEXT[name])
        if name in HIDDEN:
            end = re.compile(rf"</{name}\s*>" + ("|<body" if name == "head" else ""), re.I).search(page, at)
            at = len(page) if end is None else end.start() if end[0].lower() == "<body" else end.end()
        elif (name in CONTAINERS or tag[3] and name not in VOID) and not (tag[3] or "").endswith("/"):
            names = sorted(p for m in _NAMES.findall(tag[3] or "") for p in _NUMBER.sub("0", "".join(m).lower()).split())
            container = " ".join([name, *names])
            if name in CONTAINERS or _marked(container):
                path.append(container)
                found.append((tuple(path), None))


def place(path: tuple[str, ...], around: bool = True) -> str:
    """Where a chain of containers leads: 'article', 'aside' (menus, notices and the like) or 'open' for neither.

    Without `around`, the names of an article element and of what holds it do not count.
    """
    found = "open"
    elements = [container.split(" ", 1)[0] for container in path]
    inner = 0 if around else next((elements.index(e) + 1 for e in ("article", "main") if e in elements), 0)
    for k, (name, container) in enumerate(zip(elements, path, strict=True)):
        if name in ASIDE or name == "header" and found == "open" or k >= inner and _marked(container):
            return "aside"
        if name in ("article", "main"):
            found = "article"
    return found


def template(pages: list[list[Token]]) -> set[Token]:
    """The tokens that pages of one host have in common as their template.

    Tokens that occur equally often on every page form a class; a text counts
    only if no page has its container without it. A class keeps those tokens that
    follow each other in one order wherever they occur, and is valid if all of
    them stand in one slot (the room between two neighbouring tokens) of the
    wider classes before it. It then cuts that slot into smaller ones.
    """
    at: dict[Token, list[int]] = defaultdict(list)
    owner: list[int] = []
    for k, page in enumerate(pages):
        for token in page:
            at[token].append(len(owner))
            owner.append(k)
    vectors = {token: tuple([owner[a] for a in own]) for token, own in at.items() if len(own) >= FIXED}
    classes = defaultdict(list)
    for token, vector in vectors.items():
        around = vectors.get((token[0], None), ()) if token[0] else range(len(pages))
        if len(set(vector)) >= FIXED and set(vector) == set(around):
            classes[vector].append(token)
    shared: set[Token] = set()
    slots, used = [0] * len(owner), 0
    rows = []
    for members in classes.values():  # each in the order of its first occurrences
        row = members[:1]
        for token in members[1:]:
            first, last, own = at[row[0]], at[row[-1]], at[token]
            if all(a < b for a, b in zip(last, own, strict=True)) and all(b < a for a, b in zip(first[1:], own, strict=False)):
                row.append(token)
        rows.append(row)
    for row in sorted(rows, key=lambda row: at[row[0]][0] - at[row[-1]][0]):  # the widest first
        if len({slots[a] for token in row for a in at[token]}) == 1:
            shared.update(row)
            for k, (token, following) in enumerate(zip(row, row[1:], strict=False), used + 1):
                for a, b in zip(at[token], at[following], strict=True):
                    slots[a + 1: b] = [k] * (b - a - 1)
            used += len(row)
    return shared


def repeated_parts(page: list[Token], shared: set[Token], places: dict[tuple[str, ...], str]) -> set[int]:
    """Positions of the template's texts that stand in a container of their own.

    A repeated text next to text of the page's own, such as the heading above a
    recipe's list, belongs to what it stands with. Lists and tables are part of
    the container around them, and so is everything within an article. A header
    element counts as the container that it heads.
    """
    opened: dict[tuple[str, ...], int] = {}  # where the latest container of each kind opens
    holders: dict[int, int] = {}
    filled: set[int] = set()
    for k, (path, text) in enumerate(page):
        if text is None:
            opened[path] = k
            continue
        while path and path[-1].split(" ", 1)[0] == "header":
            path = path[:-1]
        if page[k] in shared:
            holders[k] = opened.get(path, -1)
            continue
        if places[page[k][0]] == "aside":
            continue
        filled.add(opened.get(path, -1))
        while path and (places[path] == "article" or path[-1].split(" ", 1)[0] in SCOPES):
            path = path[:-1]
            filled.add(opened.get(path, -1))
    return {k for k, holder in holders.items() if holder not in filled}


def extract_group(pages: list[str]) -> list[str]:
    """The main text of each page; all pages are from one host.

    That is what a page fills into the slots of the template within its article
    element, or, without such an element, outside of what is marked as something
    else, with the template's texts that stand among it. A host may hold only
    copies of one article, which then look like a template: if that makes up half
    of the text in all articles or more, it stays. Where names mark every article
    of a page as something else, the longer one of these articles and the text
    outside is the main text.
    """
    parsed = [tokens(p) for p in pages]
    shared = template(parsed)
    places = {path: place(path) for page in parsed for path, _ in page}
    apart = [repeated_parts(page, shared, places) for page in parsed]
    lengths = [(len(text), k in alone) for page, alone in zip(parsed, apart, strict=True)
               for k, (path, text) in enumerate(page) if text is not None and places[path] == "article"]
    copies = 2 * sum(n for n, alone in lengths if alone) >= sum(n for n, _ in lengths)
    out = []
    for page, alone in zip(parsed, apart, strict=True):
        notices = set() if copies else alone
        texts = [(k, path, text) for k, (path, text) in enumerate(page) if text is not None]
        kept = [text for k, path, text in texts if places[path] == "article" and k not in notices]
        if not kept:
            outside = [text for k, path, text in texts if places[path] == "open" and k not in alone]
            marked = [text for k, path, text in texts if place(path, around=False) == "article" and k not in notices]
            kept = max(outside, marked, key=lambda texts: sum(map(len, texts)))
        out.append("\n".join(kept))
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds `main_text` to every page (`url`, `html`).

    The pages of a host with very many are spread evenly over groups of about
    PAGES, each with a template of its own. The values of a row decide its group,
    so the result does not depend on how the table is stored. A null or empty page
    has an empty text, and pages without a host share one template. An earlier
    column of that name is replaced.
    """
    kept = pages.drop("main_text")
    names = kept.columns
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Only hosts with several groups are sent to all tasks: one for every 150 pages at most.
    large = (kept.groupBy(host.alias("host")).agg(F.round(F.count("*") / PAGES).cast("long").alias("groups")).filter("groups > 1"))
    hashed = [name for name, kind in kept.dtypes if "map<" not in kind and "variant" not in kind]  # Spark hashes no others
    rows = kept.select(F.struct(*names).alias("row"), host.alias("host"), F.xxhash64(*hashed).alias("spread"))
    dealt = rows.join(F.broadcast(large), "host", "left").select(
        "row", "host", F.pmod("spread", F.coalesce("groups", F.lit(1))).alias("part"), "spread")
    laid = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "spread")

    def extract(batches):
        rest = None
        for batch in chain(batches, [None]):
            if batch is None:
                rows, rest = rest, None
            else:
                rows = pa.concat_batches([rest, batch]) if rest else batch
            if not rows:
                continue
            keys = list(zip(rows.column("host").to_pylist(), rows.column("part").to_pylist(), strict=True))
            ends = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]] + [len(keys)]
            cuts = [0]
            for end in ends:
                while end - cuts[-1] >= 2 * PAGES:  # equal rows may all fall into one group
                    cuts.append(cuts[-1] + PAGES)
                if end < len(keys) or batch is None:  # the last group may go on in the next batch
                    cuts.append(end)
            if batch is not None:
                rest = rows.slice(cuts[-1])
            row = rows.slice(0, cuts[-1]).column("row")
            sources = row.field("html").to_pylist()
            done = [text for a, b in zip(cuts, cuts[1:], strict=False) for text in extract_group([s or "" for s in sources[a:b]])]
            yield pa.RecordBatch.from_arrays([*row.flatten(), pa.array(done, pa.string())], names=[*names, "main_text"])

    return laid.mapInArrow(extract, extended(kept, "main_text string"))
