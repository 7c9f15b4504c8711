"""Parse possibly malformed HTML into a balanced stream of block tags and text nodes."""

import html
import re
import zlib

from tapetalk.llm.kernels.wrapper import TEXT_TAG, Term, collapse_repeats

PAGE, FURNITURE, MAIN = "page", ".~", ".!"
MAX_DEPTH = 60
MAX_CACHED_TAGS = 50_000

# HTML tag names, grouped by their role in a page.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FLOW_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption thead tbody tr th td".split()
)
CONTAINER_TAGS = set(
    "article main section div table center details summary address fieldset hgroup".split()
)
BOILERPLATE_TAGS = set("nav menu aside header footer form dialog".split())
WIDGET_TAGS = set(
    "button select label noscript template iframe object svg canvas video audio".split()
)
BREAK_TAGS = set("br hr html head body".split())
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
LAYOUT_TAGS = set("div section table tbody tr td".split())
BLOCK_TAGS = FLOW_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}} | {
    name: tag_group
    for tag_group in ({"dt", "dd"}, {"td", "th"}, HEADINGS)
    for name in tag_group
}
# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = set("""
    ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert newsletter
    subscribe signup login search menu nav navbar navigation breadcrumb breadcrumbs pagination sidebar aside widget
    complementary header masthead footer contentinfo share sharing social related recommended popup modal dialog
    comment comments reply replies byline
    """.split())

MARKUP_PATTERN = re.compile(
    r"""(<(?:!--.*?(?:-->|\Z)"""
    + "".join(
        rf"|{name}(?=[\s/>]).*?(?:</{name}\s*>|\Z)"
        for name in ("script", "style", "title", "textarea")
    )
    + r"""|/?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?|[!?][^>]*+>?))""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/>.]*)")
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")


class PageParser:
    """Parses pages into term trees, stripping inline tags and dropping scripts, styles and comments."""

    def __init__(self):
        self.known_tags: dict[str, tuple[str, bool, str | None]] = {}

    def read(self, page: str, marked: bool = False) -> tuple[Term, list[str]]:
        """Return a page's term tree and its texts. If ``marked``, each text term is marked with its text's index."""
        if len(self.known_tags) > MAX_CACHED_TAGS:
            self.known_tags.clear()
        open_tags = [PAGE]
        open_terms = [(PAGE, [])]
        texts = []
        fragments, link_chars, in_link = [], 0, False

        def close_element() -> None:
            open_tags.pop()
            label, children = open_terms.pop()
            if label:
                open_terms[-1][1].append(
                    _build_element(label, collapse_repeats(children))
                )

        tokens = MARKUP_PATTERN.split(page)
        for fragment, markup in zip(tokens[::2], [*tokens[1::2], "</p>"], strict=True):
            if fragment:
                fragments.append(html.unescape(fragment))
                link_chars += in_link and len(fragments[-1])
            name, is_end, label = self.known_tags.get(markup) or self._describe(markup)
            if not (
                name in open_tags[-MAX_DEPTH:] or name in BLOCK_TAGS
                if is_end
                else label
            ):
                in_link = not is_end if name == "a" else in_link
                fragments += " " * (name in BREAK_TAGS)
                continue
            if text := " ".join("".join(fragments).split()):
                text_fields = (
                    len(text),
                    min(link_chars, len(text)),
                    zlib.crc32(text.encode()),
                    (len(texts),) * marked,
                )
                open_terms[-1][1].append(
                    Term(TEXT_TAG, (), False, False, 1, *text_fields)
                )
                texts.append(text)
            fragments = []
            link_chars = 0
            in_link = in_link and not is_end
            for _ in range(_count_closed_elements(open_tags, name, is_end)):
                close_element()
            if not is_end:
                # Beyond MAX_DEPTH, only boilerplate gets its own term; other text is added to the enclosing element.
                needs_term = len(open_tags) < MAX_DEPTH or (
                    label.endswith(FURNITURE) and not _in_deep_term(open_terms)
                )
                open_tags.append(name)
                open_terms.append(
                    (label, []) if needs_term else (None, open_terms[-1][1])
                )
        while len(open_tags) > 1:
            close_element()
        return Term(PAGE, collapse_repeats(open_terms[0][1])), texts

    def _describe(self, markup: str) -> tuple[str, bool, str | None]:
        """Return a tag's name, whether it is an end tag, and the label of the element it opens, if any."""
        slash, name = TAG_NAME_PATTERN.match(markup.lower()).groups()
        if (
            name in ("script", "style", "title", "textarea", PAGE)
            or not name[:1].isalpha()
        ):
            return "", False, None
        attributes = () if slash else ATTRIBUTE_PATTERN.findall(markup, len(name) + 1)
        label = (
            None
            if slash
            else _build_label(
                name, {key.lower(): value.strip("\"'") for key, value in attributes}
            )
        )
        if len(markup) < 200:
            self.known_tags[markup] = name, bool(slash), label
        return name, bool(slash), label


def _build_label(name: str, attributes: dict[str, str]) -> str | None:
    """Build a label from the tag name, its first class without numeric IDs, and any boilerplate or main suffix."""
    if name in BREAK_TAGS or name in VOID_TAGS:
        return None
    attribute_text = " ".join(attributes.get(key, "") for key in ("class", "role"))
    attribute_text += f" {attributes.get('id', '')}" if name not in HEADINGS else ""
    words = {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+", attribute_text)
    }
    is_main = name in ("article", "main") or attributes.get("role") == "main"
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = (
        "comment" in words if is_main else not words.isdisjoint(BOILERPLATE_WORDS)
    )
    if is_boilerplate or is_hidden or name in BOILERPLATE_TAGS or name in WIDGET_TAGS:
        suffix = FURNITURE
    elif name in BLOCK_TAGS:
        suffix = MAIN * is_main
    else:
        return None
    class_name = re.sub(
        r"[^\w-]|[-_]\d+|\d{3,}", "", "".join(attribute_text.split()[:1])
    )
    return f"{name}.{class_name}{suffix}" if class_name else name + suffix


def _build_element(label: str, children: tuple[Term, ...]) -> Term:
    """Build a term, labeling classless layout tags by their first child so dissimilar siblings are not collapsed."""
    if label in LAYOUT_TAGS and children:
        first = children[0]
        label = f"{label}.[{first.label}{'+' * first.repeated}{'@' * (2 * first.link_chars > first.chars)}]"
    return Term(label, children)


def _count_closed_elements(open_tags: list[str], name: str, is_end: bool) -> int:
    """Count the open elements that a tag closes. An unmatched end tag closes none."""
    innermost = open_tags[: -MAX_DEPTH - 1 : -1]
    if is_end:
        return innermost.index(name) + 1 if name in innermost else 0
    count = 0
    while name in BLOCK_TAGS and (
        innermost[count] == "p" or innermost[count] in IMPLIED_END_TAGS.get(name, ())
    ):
        count += 1
        if count == len(innermost):
            break
    return count


def _in_deep_term(open_terms: list[tuple]) -> bool:
    return open_terms[-1][1] is not open_terms[MAX_DEPTH - 1][1]
