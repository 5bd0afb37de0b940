"""Parse HTML with Spark's built-in regex functions, so pages never leave the JVM.

Every pattern scans the page from the start, skipping whole tags, comments, scripts and styles.
Markup inside those, or inside an attribute value, is therefore never mistaken for an element.
The scan never backtracks over a step, so it is linear in page size and uses constant stack depth.
Character runs are written as plain `[^x]*`, which Java scans far faster than any other form.

Tag and attribute names are case-insensitive. Attribute values may be double-quoted, single-quoted or
unquoted, and may contain entities. An end tag closes the nearest open element with that name and
all of its open descendants.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from html import unescape as python_unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.evaluation import collection_literal, let
from leadmill.functions.text import null_to_empty, strip

_TAG_NAME_END = r"(?=[\s/>])"
# Quotes are only significant directly after '='. An unclosed quote is treated as a literal character.
_ATTRIBUTE_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_ATTRIBUTE = rf"(?>[\s/]*+[^\s/>][^\s/>=]*(?:\s*+{_ATTRIBUTE_VALUE})?)"
# The rest of a tag, excluding the closing '>'.
_ATTRIBUTES = rf"(?>[^>=]*)(?:{_ATTRIBUTE_VALUE}[^>=]*)*+"
# A comment between its '<' and '>', and a script or style from its tag name up to its end tag.
_COMMENT = r"!--(?:-?(?=>)|[^-]*(?:-(?!->)[^-]*)*+-*)"
_SCRIPT_OR_STYLE = "|".join(
    rf"(?i:{name}){_TAG_NAME_END}{_ATTRIBUTES}[^<]*(?:<(?!/(?i:{name}){_TAG_NAME_END})[^<]*)*+"
    for name in ("script", "style")
)
# Anything that can appear between '<' and '>', with the most common alternatives first.
_MARKUP_BODY = rf"[/?][^>]*|[a-rt-z]{_ATTRIBUTES}|{_COMMENT}|{_SCRIPT_OR_STYLE}|[A-Za-z]{_ATTRIBUTES}|![^>]*"
_MARKUP = rf"(?><(?:{_MARKUP_BODY})>?)"

# Void elements never have content. The second pattern matches a void or self-closing tag after its '<'.
_VOID_TAG_NAMES = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_VOID_OR_SELF_CLOSING_TAG = (
    rf"(?:(?i:{_VOID_TAG_NAMES}){_TAG_NAME_END}{_ATTRIBUTES}"
    rf"|(?={_ATTRIBUTES}(?<=/))[A-Za-z][^\s/>]*+{_ATTRIBUTE}*+[\s/]++)>"
)
_ANY_TAG = rf"(?!(?i:script|style){_TAG_NAME_END})/?[A-Za-z]"
_MAX_BALANCED_DEPTH = 8

# In attribute values, a named entity needs its semicolon before '=' or a letter, so 'page?a=1&copy=2' stays intact.
_NUMERIC_ENTITY = r"&#[0-9]++;?+|&#[xX]\p{XDigit}++;?+"
_TEXT_TOKEN = rf"[^&]+|{_NUMERIC_ENTITY}|&\p{{Alnum}}*+;?"
_ATTRIBUTE_VALUE_TOKEN = rf"[^&]+|{_NUMERIC_ENTITY}|&\p{{Alnum}}++(?:;|(?!=))|&"
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_HTML_WHITESPACE = " \t\n\f\r"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _until_tag_pattern(tag_pattern: str) -> str:
    """Build a pattern for all text and markup before the next '<' that is followed by `tag_pattern`."""
    return rf"(?>[^<]*)(?:<(?!{tag_pattern})(?:{_MARKUP_BODY}|)[^<]*)*+"


def _through_attribute_name_pattern(attribute: str) -> str:
    """Build a pattern that matches from a tag's name through the first attribute name equal to `attribute`."""
    name_pattern = rf"[\s/]*+(?i:{attribute})(?=[\s/>=])"
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _literal_or_entity_pattern(characters: str, literal_patterns: Iterable[str]) -> str:
    """Build a pattern for any of `literal_patterns`, or an entity that encodes one of the ASCII `characters`."""
    named_patterns = [
        f"&{name}"
        for name, text in html5.items()
        if name.endswith(";") and text in set(characters)
    ]
    codes = [ord(character) for character in characters]
    numeric_patterns = [
        rf"&#(?:0*+{code}(?![0-9])|[xX]0*+(?i:{code:x})(?!\p{{XDigit}}));?+"
        for code in codes
    ]
    return f"(?:{'|'.join([*literal_patterns, *named_patterns, *numeric_patterns])})"


def _overlapping_entities_pattern(value: str) -> str:
    """Build a pattern for the entities inside which a false match of `value` could start."""
    terminated_entities = [
        f"&{name}" for name in html5 if name.endswith(";") and value in name
    ]
    legacy_entities = [
        rf"&{name}(?![=\p{{Alnum}}])"
        for name in _LEGACY_ENTITY_NAMES
        if value[:1] in name
    ]
    return "|".join([_NUMERIC_ENTITY, *terminated_entities, *legacy_entities])


@dataclass(frozen=True)
class Tag:
    """Selects elements by tag name and, optionally, by entity-decoded attribute values."""

    name: str
    conditions: str = ""

    def equal(self, attribute: str, value: str) -> "Tag":
        """Match only elements whose attribute equals `value`."""
        return self._where(attribute, "{value}", value)

    def containing(self, attribute: str, value: str) -> "Tag":
        """Match only elements whose attribute contains `value`."""
        return self._where(
            attribute,
            "(?:(?!{value})(?>(?=&)(?:{entity})|{char}))*+{value}{char}*+",
            value,
        )

    def with_word(self, attribute: str, value: str) -> "Tag":
        """Match only elements whose attribute contains `value` as a whitespace-separated word."""
        return self._where(
            attribute, "(?:{char}*?{space})??{value}(?:{space}{char}*+)?", value
        )

    def _where(self, attribute: str, template: str, value: str) -> "Tag":
        subpatterns = {
            "value": "".join(
                _literal_or_entity_pattern(character, [re.escape(character)])
                for character in value
            ),
            "entity": _overlapping_entities_pattern(value),
        }
        quote_styles = (
            ('"', '[^"]', [r"\s"], '"'),
            ("'", "[^']", [r"\s"], "'"),
            ("(?![\"'])", r"[^\s>]", [], r"[\s>]"),
        )
        alternatives = "|".join(
            prefix
            + template.format(
                char=char,
                space=_literal_or_entity_pattern(_HTML_WHITESPACE, space),
                **subpatterns,
            )
            + suffix
            for prefix, char, space, suffix in quote_styles
        )
        return Tag(
            self.name,
            rf"{self.conditions}(?={_through_attribute_name_pattern(attribute)}\s*+=\s*+(?:{alternatives}))",
        )

    @property
    def start(self) -> str:
        """Pattern for the name in a complete start tag."""
        return rf"(?i:{self.name}){_TAG_NAME_END}{self.conditions}(?={_ATTRIBUTES}>)"

    @property
    def end(self) -> str:
        """Pattern for the slash and name in an end tag."""
        return rf"/(?i:{self.name}){_TAG_NAME_END}"


def extract_first_start_tag(html: Column, tag: Tag) -> Column:
    """Return the start tag of the first matching element, or ''."""
    return F.regexp_extract(
        html, rf"\A{_until_tag_pattern(tag.start)}(<{_ATTRIBUTES}>)", 1
    )


def has_element(html: Column, tag: Tag) -> Column:
    """Check whether the HTML contains a matching element."""
    return html.rlike(rf"\A{_until_tag_pattern(tag.start)}<")


def extract_first_elements(html: Column, *tags: Tag) -> Column:
    """Return the first matching element for each tag, including its start tag but not its end tag, or null.

    A single regex extracts an element whose content is balanced. For any other element it returns the
    rest of the page, and the end is then found by scanning all of the page's tags with a stack.
    """

    def extract_element_or_remainder(tag: Tag) -> Column:
        balanced = rf"{_ATTRIBUTES}>{_balanced_content_pattern(_MAX_BALANCED_DEPTH)}(?=<{tag.end})"
        return F.regexp_extract(
            html,
            rf"\A{_until_tag_pattern(tag.start)}(<(?:{_VOID_OR_SELF_CLOSING_TAG}|{balanced}|(?s:.*)))",
            1,
        )

    def resolve_element(match: Column) -> Column:
        prefix = F.left(html, F.length(html) - F.length(match))
        return F.when(~html.endswith(match), match).when(
            match != "", _extract_until_closing_tag(prefix, match)
        )

    return F.transform(
        F.array(*map(extract_element_or_remainder, tags)), resolve_element
    )


def extract_first_element(html: Column, tag: Tag) -> Column:
    """Single-tag version of `extract_first_elements`."""
    return extract_first_elements(html, tag)[0]


def extract_first_texts(html: Column, *tags: Tag) -> Column:
    """Return the decoded text of each element from `extract_first_elements`, or ''."""
    texts = F.transform(
        extract_first_elements(html, *tags),
        lambda element: null_to_empty(strip_markup(element)),
    )
    return F.transform(texts, unescape)


def split_at_tags(html: Column) -> Column:
    """Split the HTML into pieces, each running from one start or end tag up to the next."""
    skip_pattern = _until_tag_pattern(_ANY_TAG)
    return F.regexp_extract_all(
        html, F.lit(rf"\G{skip_pattern}({_MARKUP}{skip_pattern})"), 1
    )


def tag_name(piece: Column) -> Column:
    """Return the tag name of a `split_at_tags` piece: 'name' (start), '/name' (end) or 'name/' (void or self-closing)."""
    name = F.lower(F.regexp_extract(piece, r"\A<(/?[^\s/>]*)", 1))
    return F.concat(
        name, F.when(piece.rlike(rf"\A<{_VOID_OR_SELF_CLOSING_TAG}"), "/").otherwise("")
    )


def _balanced_content_pattern(depth: int) -> str:
    """Build a pattern for the longest run of content with balanced tags, nested at most `depth` levels."""
    markup = rf"{_VOID_OR_SELF_CLOSING_TAG}|(?>{_SCRIPT_OR_STYLE})</[^>]*|(?![A-Za-z/])(?:{_COMMENT}|[!?][^>]*|)"
    if depth:
        start_tag = rf"(?<name{depth}>[A-Za-z][^\s/>]*+){_ATTRIBUTES}>"
        markup += rf"|{start_tag}{_balanced_content_pattern(depth - 1)}</(?i:\k<name{depth}>){_TAG_NAME_END}[^>]*"
    return rf"(?>[^<]*)(?:<(?:{markup})[^<]*)*+"


def _extract_until_closing_tag(prefix: Column, remainder: Column) -> Column:
    """Return the element at the start of `remainder`, given the preceding HTML in `prefix`."""

    def update_stack(stack: Column, name: Column) -> Column:
        """Apply one tag to the stack: a string of open element names, innermost first, with spaces around each."""
        match_position = F.position(
            F.concat(F.overlay(name, F.lit(" "), 1), F.lit(" ")), stack
        )
        return (
            F.when(name.endswith("/"), stack)
            .when(~name.startswith("/"), F.concat(F.lit(" "), name, stack))
            .when(match_position > 0, F.substr(stack, match_position + F.length(name)))
            .otherwise(stack)
        )

    def extract_element(ancestors: Column, pieces: Column) -> Column:
        def consume_tag(state: Column, name: Column) -> Column:
            is_open = (state.tags == 0) | (
                F.octet_length(state.stack) > F.octet_length(ancestors)
            )
            next_state = F.struct(
                (state.tags + 1).alias("tags"),
                update_stack(state.stack, name).alias("stack"),
            )
            return F.when(is_open, next_state).otherwise(state)

        # A sentinel tag marks the end of the page. Like a closing tag, it is excluded from the element.
        names = F.array_append(F.transform(pieces, tag_name), "/")
        num_consumed = F.aggregate(
            names,
            F.struct(F.lit(0).alias("tags"), ancestors.alias("stack")),
            consume_tag,
        ).tags
        return F.array_join(F.slice(pieces, 1, num_consumed - 1), "")

    initial_stack = F.aggregate(
        F.transform(split_at_tags(prefix), tag_name), F.lit(" "), update_stack
    )
    return let(
        initial_stack,
        lambda ancestors: let(
            split_at_tags(remainder), lambda pieces: extract_element(ancestors, pieces)
        ),
    )


def extract_attribute_values(html: Column, tag: Tag, attribute: str) -> Column:
    """Return the attribute's value for every matching element that has it, in document order. Entities are not decoded."""
    name_pattern = _through_attribute_name_pattern(attribute)
    value_pattern = r"""(?:\s*+=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*))?"""
    skip_pattern = _until_tag_pattern(tag.start + name_pattern)
    pattern = rf"\G{skip_pattern}<[^\s/>]+(?={name_pattern}{value_pattern}){_ATTRIBUTES}{skip_pattern}"
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def hrefs(html: Column) -> Column:
    """Return the decoded `href` of every link, in document order."""
    return F.transform(extract_attribute_values(html, Tag("a"), "href"), unescape_value)


def strip_markup(html: Column) -> Column:
    """Remove all markup, replacing each <br> with a newline. Entities are not decoded."""
    text = F.regexp_replace(
        F.regexp_replace(html, rf"<(?i:br){_TAG_NAME_END}", "\n$0"), _MARKUP, ""
    )
    return F.when(html.contains("<"), text).otherwise(html)


def extract_compact_text(html: Column) -> Column:
    """Decode and trim each text node, then concatenate them without a separator."""
    text_nodes = F.regexp_extract_all(
        html, F.lit(rf"\G(?:{_MARKUP})*+((?:[^<]+|<(?![A-Za-z/!?]))++)"), 1
    )
    return F.array_join(
        F.transform(text_nodes, lambda piece: strip(unescape(piece))), ""
    )


def unescape(text: Column) -> Column:
    """Decode named and numeric entities once: '&amp;lt;' becomes '&lt;'. Legacy names need no semicolon: '&copy2024'."""

    def decode_named(piece: Column) -> Column:
        legacy_name = F.regexp_extract(
            piece, rf"\A&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})", 0
        )

        def try_lookup(acc: Column, name: Column) -> Column:
            suffix = F.substr(piece, F.length(name) + 1)
            return F.coalesce(
                acc, F.concat(F.try_element_at(_named_entity_map(), name), suffix)
            )

        return F.aggregate(
            F.array(piece, legacy_name), F.lit(None).cast("string"), try_lookup
        )

    return _decode_entities(text, _TEXT_TOKEN, decode_named)


def unescape_value(value: Column) -> Column:
    """Like `unescape`, for attribute values: a name without a semicolon is not decoded before '=' or an alphanumeric."""
    return _decode_entities(
        value,
        _ATTRIBUTE_VALUE_TOKEN,
        lambda piece: F.try_element_at(_named_entity_map(), piece),
    )


def _decode_entities(
    text: Column, token_pattern: str, decode_named: Callable[[Column], Column]
) -> Column:
    def decode_token(piece: Column) -> Column:
        return (
            F.when(~piece.startswith("&") | (piece == "&"), piece)
            .when(
                piece.startswith("&#"),
                let(_parse_entity_code_point(piece), _code_point_to_char),
            )
            .otherwise(F.coalesce(decode_named(piece), piece))
        )

    decoded = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), decode_token),
        "",
    )
    amp_entity = F.lit("&amp;")
    return (
        F.when(~text.contains("&"), text)
        .when(
            ~F.replace(text, amp_entity).contains("&"),
            F.replace(text, amp_entity, F.lit("&")),
        )
        .otherwise(decoded)
    )


@cache
def _named_entity_map() -> Column:
    # Spark's map lookup is a linear scan, so put the common characters with low code points first.
    return collection_literal(
        {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)},
        "map<string,string>",
    )


def _parse_entity_code_point(entity: Column) -> Column:
    """Return the code point of a numeric entity, or null if it has too many digits."""
    decimal = F.regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(entity, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    return (
        F.when(decimal != "", decimal)
        .otherwise(F.conv(hexadecimal, 16, 10))
        .cast("int")
    )


def _code_point_to_char(code: Column) -> Column:
    """Return the character for a numeric entity's code point. As in browsers, 128 to 159 are read as Windows-1252."""
    cp1252_chars = "".join(
        python_unescape(f"&#{code_point};") for code_point in range(128, 160)
    )
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        F.when(
            code.between(128, 159), F.substr(F.lit(cp1252_chars), code - 127, F.lit(1))
        )
        .when(is_valid, F.format_string("%c", code))
        .otherwise(_REPLACEMENT_CHARACTER)
    )
