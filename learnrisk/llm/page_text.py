"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of texts, each named by the element that frames it. A
wrapper is a regular expression over such names without unions: texts in order,
some repeated, some optional, with a slot each. The streams of a host are aligned
one after another; what only some pages have becomes optional, and what comes
several times in a row becomes a repeated group. Each stream is then matched
against the whole wrapper. The slots that it fills are its branch, and the article
is chosen among them, so pages of another template are read by their own slots.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
_SILENT = "script|style|noscript|template|svg|iframe|object|select|textarea|title"
_TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset("""html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody
    tfoot tr td th blockquote pre figure figcaption address header footer nav aside form fieldset details summary menu
    dialog hr center""".split())
_INNER = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th".split())  # a new one closes the last one
_EMPTY = frozenset(["hr"])
#: Elements that frame texts; lists and tables do if they have a class, id or role.
_FRAMES = frozenset("body main article section div header footer form fieldset".split())
_NAMED_FRAMES = frozenset("ul ol table td".split())
#: Elements that are never part of the article. Headers and footers are if they lie in it.
_ASIDE = frozenset("head nav aside menu dialog".split())
#: Words in class, id and role that hint at text beside the article, where no article element tells.
_ASIDE_WORD = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|notices?|alert|cookies?|consent"
    r"|gdpr|banner|ads?|adverts?|advertisement|sponsor(?:ed)?|promo|comments?|respond|replies|disqus|share|social|related"
    r"|breadcrumbs?|newsletter|subscribe|popup|modal|search|login|signup|pagination|toolbar|complementary|contentinfo)"
    r"(?:$|[\s_-])", re.I)
#: Classes of what is put into an article without being part of it. Only whole names count there.
_INSERTED = frozenset("""ad ads advert adverts advertisement sponsored comment comments comment-list reader-comments
    cookie-notice newsletter""".split())
_WIDEST_GROUP = 4


def _frame(outer: str | None, name: str, attributes: str) -> str | None:
    """The place of texts in an element: a path of frames, ``?`` for a hint that it is no article; None if it is none."""
    if outer is None or name in _ASIDE:
        return None
    article = "/article" in outer
    if name in ("header", "footer") and not article and "/main" not in outer or name == "form" and article:
        return None
    if name not in _FRAMES and name not in _NAMED_FRAMES:
        return outer
    labels = {kind.lower(): a or b or c for kind, a, b, c in _NAMED.findall(attributes)} if attributes else {}
    if (article or name == "article") and not _INSERTED.isdisjoint(" ".join(labels.values()).lower().split()):
        return None
    if article:
        return outer
    if name in ("body", "main", "article"):
        return f"{outer}/{name}"
    if not labels and name in _NAMED_FRAMES:
        return outer
    # A section is part of a text, whatever its name.
    hint = "?" * (name == "form" or name != "section" and bool(_ASIDE_WORD.search(" ".join(labels.values()))))
    label = re.sub(r"[\d/?]+", "", (labels.get("class") or labels.get("id") or labels.get("role") or "").lower())
    return f"{outer}/{hint}{name}" + "".join(f".{word}" for word in label.split()[:1])


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page that can be part of an article, in order, as (place, text)."""
    blocks, words, stack, last = [], [], [("", "")], 0

    def close() -> None:
        if stack[-1][1] is not None:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                blocks.append((stack[-1][1], text))
        words.clear()

    for token in _TOKEN.finditer(page):
        words.append(page[last:token.start()])
        last, name = token.end(), (token[3] or "").lower()
        if name == "br" or (not name and token[1]):
            words.append(" ")
        if name not in _BLOCKS:
            continue
        close()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _EMPTY:
            if name in _INNER:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name or stack[i][0] not in _INNER), 0)
                if stack[depth][0] == name:
                    del stack[depth:]
            stack.append((name, _frame(stack[-1][1], name, token[4])))
    words.append(page[last:])
    close()
    return blocks


def fold(places: list[str]) -> tuple[list[tuple[tuple[str, ...], bool]], list[int]]:
    """A stream with repeats in a row put together: (group of places, repeated), and the slot of each place."""
    items, slots, first, i = [], [], 0, 0
    while i < len(places):
        for width in range(1, _WIDEST_GROUP + 1):
            group, n = places[i:i + width], 1
            while places[i + n * width:i + (n + 1) * width] == group:
                n += 1
            if n > 1:
                break
        else:
            group, n = places[i:i + 1], 1
        items.append((tuple(group), n > 1))
        slots += [*range(first, first + len(group))] * n
        first, i = first + len(group), i + n * len(group)
    return items, slots


def match(wrapper: list, items: list) -> list[int] | None:
    """Where in the wrapper each item of a stream is, or None if the stream doesn't match."""
    found, at = [], 0
    for group, _ in items:
        while at < len(wrapper) and wrapper[at][0] != group:
            at += 1
        if at == len(wrapper):
            return None
        found.append(at)
        at += 1
    return found


def align(wrapper: list, items: list) -> list:
    """The wrapper, (group, repeated, optional) in order, widened to match one more stream."""
    found = match(wrapper, items)
    if found is not None:
        repeated = {at for at, item in zip(found, items) if item[1]}
        return [(g, r or at in repeated, o or at not in set(found)) for at, (g, r, o) in enumerate(wrapper)]
    out: list = []
    for same, i, j, k, m in SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in items], False).get_opcodes():
        if same == "equal":
            out += [(x[0], x[1] or y[1], x[2]) for x, y in zip(wrapper[i:j], items[k:m])]
        else:
            out += [(x[0], x[1], True) for x in (*wrapper[i:j], *items[k:m])]
    return out


def _digest(*texts: str) -> str:
    return blake2b("\0".join(texts).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def _add(one: list | None, two: list) -> list:
    """Sums up a slot: [pages, characters, text if it is always the same, page if it is always the same]."""
    if one is None:
        return list(two)
    return [one[0] + two[0], one[1] + two[1], one[2] if one[2] == two[2] else None, one[3] if one[3] == two[3] else None]


def page_stream(page: str) -> tuple[list, list[int], list[str]]:
    """The folded stream of a page, and its texts with the slot of each."""
    blocks = page_blocks(page)
    runs = [i for i, block in enumerate(blocks) if not i or block[0] != blocks[i - 1][0]]
    items, slots = fold([blocks[i][0] for i in runs])
    return items, slots, ["\n".join(b[1] for b in blocks[i:j]) for i, j in zip(runs, [*runs[1:], len(blocks)])]


def article_slots(slots: list[tuple[str, float, bool]]) -> list[int]:
    """Which of the slots that a page fills hold its article: all in article or main elements, if there are any.

    ``slots`` are (place, characters on a page, template). Elsewhere it is every
    slot whose text differs between pages, with all that is in the innermost
    element around most of that text. Where hardly any text differs, as on copies
    of one page, nothing tells the template from the article, and all text stays.
    Places that their names give away as menus, notices and the like are never chosen.
    """
    plain = [k for k, s in enumerate(slots) if "?" not in s[0]]
    if any("/article" in s[0] for s in slots):
        return [k for k, s in enumerate(slots) if "/article" in s[0] or ("/main" in s[0] and k in plain)]
    main = [k for k, s in enumerate(slots) if "/main" in s[0]]
    if main:
        return [k for k in main if k in plain]
    varied = [k for k in plain if not slots[k][2]]
    total = sum(slots[k][1] for k in varied)
    if total < 0.1 * sum(slots[k][1] for k in plain):
        return plain
    inside = ""
    while True:
        shares: dict[str, float] = {}
        for k in varied:
            if slots[k][0].startswith(inside + "/"):
                step = "/".join(slots[k][0].split("/")[:inside.count("/") + 2])
                shares[step] = shares.get(step, 0) + slots[k][1]
        best = max(shares, key=shares.get, default="")
        if not best or shares[best] < 0.7 * total:
            return [k for k in plain if k in varied or f"{slots[k][0]}/".startswith(inside + "/")]
        inside = best


def infer_branches(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article's slots for each stream of places on a host: ``branch, slots``.

    Each task sums up the pages it reads by host and stream, so what is shuffled is
    small. Pages without a host have no common template; each stream is its own.
    """
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        streams: dict[tuple[str, str], list] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["page"]):
                items, slots, texts = page_stream(page)
                key, whole = json.dumps(items), _digest(*texts)
                filled: dict[int, list[str]] = {}
                for slot, text in zip(slots, texts):
                    filled.setdefault(slot, []).append(text)
                own = streams.setdefault((host, key), [None] * len(filled))
                for slot, parts in filled.items():
                    own[slot] = _add(own[slot], [1, sum(map(len, parts)), _digest(*parts), whole])
        yield pd.DataFrame([(host or _digest(key), host, key, json.dumps(sums)) for (host, key), sums in streams.items()],
                           columns=["site", "host", "stream", "sums"])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        streams: dict[str, list] = {}
        for key, sums in zip(parts["stream"], parts["sums"]):
            sums = json.loads(sums)
            streams[key] = [_add(a, b) for a, b in zip(streams.get(key, [None] * len(sums)), sums)]
        items = {key: [(tuple(g), r) for g, r in json.loads(key)] for key in sorted(streams)}
        wrapper: list = []
        for stream in items.values():
            wrapper = align(wrapper, stream) if wrapper else [(*item, False) for item in stream]
        filled: dict[tuple[int, int], list] = {}
        branches = {key: [(at, k) for at, (group, _) in zip(match(wrapper, stream), stream) for k in range(len(group))]
                    for key, stream in items.items()}
        for key, branch in branches.items():
            for slot, sums in zip(branch, streams[key]):
                filled[slot] = _add(filled.get(slot), sums)
        # A text is the template's if it is the same on pages that differ.
        slots = {(at, k): (wrapper[at][0][k], s[1] / s[0], s[2] is not None and s[3] is None) for (at, k), s in filled.items()}
        return pd.DataFrame([(_digest(parts["host"].iloc[0], key), article_slots([slots[s] for s in branch]))
                             for key, branch in branches.items()], columns=["branch", "slots"])

    return (_by_host(pages, url_col, html_col).select("host", "page")
            .mapInPandas(partial, "site string, host string, stream string, sums string")
            .groupBy("site").applyInPandas(whole, "branch string, slots array<int>"))


def _by_host(pages: DataFrame, url_col: str, html_col: str, *kept: str) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    return pages.select(*kept, host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("page"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page, one line per block: ``id_col, url_col, text, n_chars``.

    Character references are decoded and white space within a block is one blank.
    A page without text outside of menus and notices, and a null page, has an empty
    text. Adverts and reader comments are left out, also inside an article element.
    Repeated rows are extracted one by one.
    """
    branches = infer_branches(pages, url_col, html_col).select(F.col("branch").alias("__branch"), "slots").checkpoint()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(_digest(host, json.dumps(items)), slots, texts) for host, (items, slots, texts)
                     in zip(frame["host"], map(page_stream, frame["page"]))]
            yield pd.concat([frame[["id", "url"]], pd.DataFrame(found, columns=["branch", "places", "texts"])], axis=1)

    rows = _by_host(pages, url_col, html_col, F.col(id_col).alias("id"), F.col(url_col).alias("url")).mapInPandas(
        read, f"id {pages.schema[id_col].dataType.simpleString()}, url string, branch string, places array<int>, texts array<string>")
    article = F.filter("texts", lambda text, i: F.array_contains("slots", F.get("places", i)))
    return (rows.join(branches, F.col("branch") == F.col("__branch"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(article, "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
