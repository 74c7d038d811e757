"""Leaf text blocks of an HTML page, with the features that tell article text from the rest."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: A quote opens a value only behind an equals sign. As in browsers, an unclosed tag or comment reaches to the page's end.
ATTRS = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[^>=])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)(?![\w:-]){ATTRS}(?:>|\Z).*?(?:</(?P=raw)(?![\w:-])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*+)(?P<attrs>{ATTRS})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MARKED = re.compile(r"\bdata-main\b")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Deeper elements count as siblings at this depth, as in browsers.
DEEPEST = 512
#: Words that notices, forms, adverts and comment sections tend to hold.
CUES = re.compile(
    r"\b(?:cookies?|consent|privacy|subscribe|newsletter|sign (?:in|up)|log ?in|register|advertisement|sponsored|discount|"
    r"free|buy|offer|comments?|repl(?:y|ies)|share|rights reserved|terms|follow us|related|read more)\b",
    re.I,
)
#: Elements that end an open paragraph, list item or cell of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


@dataclass
class _Open:
    """An open element; ``up`` leads to the elements around it."""

    tag: str
    up: _Open | None = None
    names: list[str] = field(default_factory=list)
    main: bool = False
    linked: bool = False
    #: Tags (t:) and the words of the names (n:) of this element and those around it.
    features: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        own = {f"n:{w}" for w in self.names} | ({f"t:{self.tag}"} if self.is_block else set())
        around = self.up.features if self.up else frozenset()
        self.features = around if own <= around else around | own

    @property
    def is_block(self) -> bool:
        return self.tag not in INLINE and self.tag not in ("html", "body")


@dataclass
class Block:
    """A leaf block's text, the length of its links' texts, and the innermost element around it."""

    text: str
    linked: int
    within: _Open | None

    @property
    def main(self) -> bool:
        """Whether the block stands inside an element marked ``data-main``."""
        return self.within is not None and self.within.main

    @property
    def features(self) -> list[str]:
        """Ancestor tags (t:), the words of their names (n:), and properties of the text (x:)."""
        leaf = self.within
        while leaf and not leaf.is_block:
            leaf = leaf.up
        out = set(self.within.features) if self.within else set()
        words = self.text.count(" ") + 1
        if out <= {"t:div", "t:p"}:
            # Neither names nor telling tags: the text's length says most.
            out.add(f"x:unnamed {min(words // 8, 2)}")
        out |= {f"t:leaf {leaf.tag if leaf else 'none'}", f"x:words {min(words.bit_length(), 7)}", f"x:linked {min(self.linked * 4 // len(self.text), 4)}"}
        if self.text[-1] in ".!?…\"'”»":
            out.add("x:sentence")
        if "©" in self.text or "(c)" in self.text.lower():
            out.add("x:copyright")
        if words < 64:
            out.add(f"x:cues {min(len(CUES.findall(self.text)), 2)}")
        return sorted(out)


class _Stack:
    """The open elements, with a count of each tag, so that looking for one that isn't open costs nothing."""

    def __init__(self) -> None:
        self.open: list[_Open] = []
        self.count: Counter[str] = Counter()

    def top(self) -> _Open | None:
        return self.open[-1] if self.open else None

    def push(self, tag: str, names: list[str], main: bool) -> None:
        if len(self.open) == DEEPEST:
            self.count[self.open.pop().tag] -= 1
        up = self.top()
        self.open.append(_Open(tag, up, names, main or bool(up and up.main), tag == "a" or bool(up and up.linked)))
        self.count[tag] += 1

    def close(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Closes the innermost of ``tags`` and what is open inside it, looking no further than ``within``."""
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                self.count.subtract(o.tag for o in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return


def blocks(html: str | None) -> list[Block]:
    """The non-empty leaf blocks in page order."""
    found: list[Block] = []
    stack = _Stack()
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, stack.top()))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(html or ""):
        text, tag = m["text"], (m["tag"] or "").lower()
        if text is not None:
            parts.append(text)
            if stack.open and stack.open[-1].linked:
                linked += len(text)
        elif not tag:
            continue
        elif tag in VOID:
            if tag == "hr":
                flush()
            parts.append(" ")
        else:
            if tag not in INLINE:
                flush()
            if m["close"]:
                stack.close((tag,))
                continue
            if tag not in INLINE:
                stack.close(("p",), ("article", "section", "div", "td", "li", "main", "body", "aside", "blockquote"))
                stack.close(SIBLINGS.get(tag, ()), ("ul", "ol", "dl", "table"))
            names = [w.lower() for n in NAMED.findall(m["attrs"]) for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(n)), re.I)]
            stack.push(tag, names, bool(MARKED.search(m["attrs"])))
    flush()
    return found
