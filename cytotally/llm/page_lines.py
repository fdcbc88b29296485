"""Extract an HTML page's visible text as one line per block, and classify each line from its markup."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Line labels derived from the markup: boilerplate, undetermined, or article prose.
CHROME, UNDECIDED, PROSE = range(3)

# HTML tags, grouped by their role in text extraction.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body br center details div dl fieldset figure hr html main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Elements with optional end tags, mapped to (siblings, containers). A start tag implicitly closes an open sibling
# unless one of the containers was opened in between.
_IMPLIED_END_TAGS = {
    "li": ("li", "ol ul"),
    "dd": ("dd dt", "dl"),
    "dt": ("dd dt", "dl"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
}
# Keywords in a class, id or role that indicate boilerplate, and keywords that indicate a state instead ("has-sidebar").
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies "
    "share sidebar social subscribe".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())

# Matches a comment, a declaration, or a tag (capturing its slash, name and attributes), even if unterminated.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_PATTERN = re.compile("[a-z]+")


class _ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements. ``scope`` is 1 in ``main`` and 2 in an article."""

    unseen: bool = False
    chrome: bool = False
    scope: int = 0
    prose: bool = False
    link: bool = False


def _get_boilerplate_hints(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords in an element's tag and attributes. Inline elements only match ad keywords."""
    hints = {tag} & _BOILERPLATE_TAGS
    # Ignore the id of a heading or paragraph, since it is an anchor generated from the element's text.
    keys = ("class", "role") if tag in _PROSE_TAGS else ("class", "role", "id")
    for words in map(
        _WORD_PATTERN.findall, " ".join(attributes.get(key, "") for key in keys).split()
    ):
        if _STATE_WORDS.isdisjoint(words):
            hints |= (
                _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _ADVERT_WORDS
            ).intersection(words)
    return hints


def _enter_element(
    parent: _ElementContext, tag: str, raw_attributes: str
) -> _ElementContext:
    """Derive an element's context from its parent's. ``html``, ``body`` and ``main`` are never boilerplate."""
    attributes = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    roles = (tag, attributes.get("role"), attributes.get("itemprop"))
    scope = max(
        parent.scope,
        2 if "article" in roles or "articlebody" in roles else int("main" in roles),
    )
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate = bool(
        _get_boilerplate_hints(tag, attributes) - ({"header"} if scope == 2 else set())
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return _ElementContext(
        unseen=parent.unseen or is_hidden or is_boilerplate and tag not in _BLOCK_TAGS,
        chrome=(parent.chrome or is_boilerplate)
        and tag not in ("html", "body")
        and "main" not in roles,
        scope=scope,
        prose=tag in _PROSE_TAGS or parent.prose and scope == parent.scope,
        link=parent.link or "href" in attributes,
    )


class _OpenElementStack:
    """A stack of open elements that tolerates missing and unmatched end tags."""

    def __init__(self):
        self._stack = [("", _ElementContext())]
        self._depths: dict[str, list[int]] = {}

    @property
    def place(self) -> _ElementContext:
        return self._stack[-1][1]

    def _innermost(self, tags: str) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags.split() if self._depths.get(tag)),
            default=0,
        )

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = map(
                self._innermost, _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self.close(self._stack[sibling_depth][0])
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            self._depths.setdefault(tag, []).append(len(self._stack))
            self._stack.append((tag, _enter_element(self.place, tag, raw_attributes)))

    def close(self, tag: str) -> None:
        if self._depths.get(tag):
            depth = self._depths[tag][-1]
            while len(self._stack) > depth:
                self._depths[self._stack.pop()[0]].pop()


def _iter_text_blocks(page: str) -> Iterator[list[tuple[str, _ElementContext]]]:
    """Yield each block's visible text runs as a list of (text, context) pairs."""
    stack, runs, position = _OpenElementStack(), [], 0
    while position < len(page):
        match = _MARKUP_PATTERN.search(page, position)
        text = page[position : match.start()] if match else page[position:]
        if text and not stack.place.unseen:
            runs.append((text, stack.place))
        position = match.end() if match else len(page)
        if not match or not match[2]:
            continue
        tag = match[2].lower()
        if tag in _BLOCK_TAGS and runs:
            yield runs
            runs = []
        if match[1]:
            stack.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = (
                position
                if match[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            )
        else:
            stack.open(tag, match[3])
    yield runs


def _decode(text: str) -> str:
    # Shorten numeric character references first, because Python rejects integers with thousands of digits.
    # References that long are always either out of range or zero-padded.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def extract_text_blocks(page: str | None) -> list[tuple[str, int]]:
    """Return the decoded, whitespace-normalized text and the label of each non-empty block.

    A block is ``CHROME`` if it is inside a boilerplate element, or outside the article when the page marks one. On
    pages with no marked article, link-only lines are also ``CHROME``. The marked article's paragraphs, headings, lists,
    quotes and tables are ``PROSE``. Everything else is ``UNDECIDED``.
    """
    lines = []
    for runs in _iter_text_blocks((page or "").removeprefix("\ufeff")):
        if text := " ".join("".join([_decode(run) for run, _ in runs]).split()):
            context = max(runs, key=lambda run: len(run[0].strip()))[1]
            lines.append(
                (
                    text,
                    context,
                    context.link
                    and all(ctx.link or not re.search(r"\w", run) for run, ctx in runs),
                )
            )
    content_scope = max(
        (context.scope for _, context, _ in lines if not context.chrome), default=0
    )

    def classify_line(context: _ElementContext, is_link_only: bool) -> int:
        if (
            context.chrome
            or context.scope < content_scope
            or is_link_only
            and not content_scope
        ):
            return CHROME
        return PROSE if content_scope and context.prose else UNDECIDED

    return [
        (text, classify_line(context, is_link_only))
        for text, context, is_link_only in lines
    ]
