"""Parse literal assignments from source code and configuration text."""

import re
from string import ascii_letters, digits
from typing import NamedTuple

Span = tuple[int, int]
# One part of a value: the span of a literal, or the index of the earlier assignment that a variable refers to.
Part = Span | int

# Values of this length or more are not resolved to strings, to avoid copying one that grows line by line.
_MAX_VALUE_LENGTH = 256
_WORD_CHARACTERS = ascii_letters + digits + "_"
_NAME = r"[A-Za-z_][\w.-]*+"

# Supported assignment syntaxes.
_TARGET = re.compile(
    rf"""
      (?<![\w.]) (?<![\w.-]-) -*+ (?P<assigned>{_NAME}) ["']?\]? [ \t]*+
        (?: :[ \t]*+&?[A-Za-z_][\w.\[\]]*+[ \t]++=(?!=) | [:+.]= | => | =(?!=) | :(?![:/]) )
    | (?:\#define|\bENV|\bsetenv) [ \t]++ (?P<defined>{_NAME}) [ \t]
    | <(?P<element>{_NAME})>(?=[^<>\s]++</)
    | \b(?i:define|fetch|setdefault|(?:get|put|set)(?:env|property)?) \( \s*+ ["'](?P<argument>{_NAME})["'] [ \t]*+,
    | \b(?P<setter>(?:[Ss]et|[Ww]ith)[A-Z_]\w*+) \( (?!\s*+\w++\s*+[:=])
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [ \t]*+ (?:\(\s*+)?
    (?: [A-Za-z]{0,2} (?P<quote>\"\"\"|'''|["'`]) (?P<quoted>(?:\\.|(?!(?P=quote)).)*+) (?P=quote)
      | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>(){}\[\]])++) (?P<call>[(\[])? )
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:(?:\+|\|\||\.\.?[ \t])\s*+|\\\n\s*+|(?=["']))"""
)
_MULTILINE_STRING = re.compile(
    r"""(?s)[ \t]*+[A-Za-z]{0,2}(?P<quote>"{3}|'{3}|`)\\?\s*+(?P<body>.*?)(?P=quote)"""
)
_BLOCK_HEADER = re.compile(r"[ \t]*+[|>][+-]?[ \t]*+\r?\n(?=(?P<indent>[ ]++)\S)")
_BLOCK = re.compile(r"(?P<indent>[ ]++)(?P<body>.*+(?:\n[\r\n]*+(?P=indent).*+)*+)")
# Key-value pairs embedded in a value (connection strings, query strings), and the password before a URL's host.
_INLINE_KEY_VALUE = re.compile(
    rf"""(?<![\w.-])(?P<name>{_NAME})=(?P<value>[^\s;&"'`\\]++)""", re.ASCII
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
_INTERPOLATION = re.compile(
    r"[$#]?\{\{?[ ]*+([A-Za-z_][\w.]*+)[ ]*+\}\}?|\$([A-Za-z_]\w*+)", re.ASCII
)


class Assignment(NamedTuple):
    """A target name and the parts of its value. ``spelled`` is the resolved value, or None if it is too long.

    ``plain`` marks a single unquoted word after a colon, which could also be prose.
    """

    target: str
    parts: list[Part]
    plain: bool
    spelled: str | None


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments whose values contain a literal, in dependency order.

    Variables resolve to their previously assigned literals, including in concatenations and interpolated strings,
    and ``+=`` appends to the current value. A ``value`` that follows a ``name`` or ``key`` is assigned to the name
    given there. Setters, calls that take a name and a value or default, connection string settings and URL
    passwords all count as assignments.
    """
    assignments: list[Assignment] = []
    constants: dict[str, list[Part]] = {}

    def add_assignment(
        name: str, parts: list[Part], is_plain: bool = False
    ) -> list[Part]:
        if not parts:
            return []
        strings = [resolve_part(part, text, assignments) for part in parts]
        is_short = None not in strings and sum(map(len, strings)) < _MAX_VALUE_LENGTH
        assignments.append(
            Assignment(name, parts, is_plain, "".join(strings) if is_short else None)
        )
        return [len(assignments) - 1]

    pending_key, position = None, 0
    while target := _TARGET.search(text, position):
        name, is_append = target[target.lastgroup], target[0].endswith(("+=", " .="))
        if multiline_span := _find_multiline_span(text, target.end()):
            # A multiline value may embed a whole configuration file, so keep scanning inside it.
            parts, position, is_bare_word = [multiline_span], multiline_span[0], False
        else:
            parts, position, is_bare_word = _parse_value(text, target.end(), constants)
            # In a call or after +=, an unquoted word is a variable.
            parts = (
                []
                if is_bare_word
                and (is_append or target.lastgroup in ("argument", "setter"))
                else parts
            )
        existing_parts = constants.get(name, []) if is_append else []
        is_value = pending_key and name.lower() == "value"
        value = add_assignment(
            pending_key if is_value else name,
            existing_parts + parts,
            is_bare_word and target[0].endswith(":"),
        )
        constants[name] = constants[name.rpartition(".")[2]] = value
        pending_key = (
            assignments[-1].spelled
            if value and name.lower() in ("name", "key")
            else None
        )
        for setting in _INLINE_KEY_VALUE.finditer(text, target.end(), position):
            add_assignment(
                setting["name"], _interpolate(text, *setting.span("value"), constants)
            )
    for url_match in _URL_PASSWORD.finditer(text):
        add_assignment("password", _interpolate(text, *url_match.span(1), constants))
    return assignments


def resolve_part(part: Part, text: str, assignments: list[Assignment]) -> str | None:
    """Return the string value of a part, or None if it is too long."""
    if isinstance(part, int):
        return assignments[part].spelled
    start, end = part
    return text[start:end] if end - start < _MAX_VALUE_LENGTH else None


def _find_multiline_span(text: str, position: int) -> Span | None:
    """Return the content span of the YAML block scalar or multiline string at ``position``, if any."""
    if header := _BLOCK_HEADER.match(text, position):
        line = text[text.rfind("\n", 0, position) + 1 : position]
        value = (
            None
            if line.startswith(header["indent"])
            else _BLOCK.match(text, header.end())
        )
    elif (value := _MULTILINE_STRING.match(text, position)) and "\n" not in value[0]:
        value = None
    return value and (
        value.start("body"),
        value.start("body") + len(value["body"].rstrip()),
    )


def _parse_value(
    text: str, position: int, constants: dict[str, list[Part]]
) -> tuple[list[Part], int, bool]:
    """Parse the value at ``position``. Return its parts, the next offset and whether it is one unresolved word."""
    parts: list[Part] = []
    is_bare_word, is_first = False, True
    while term := _TERM.match(text, position):
        if term["quote"] and text.startswith(":", term.end()):
            break
        position = term.end()
        if term["call"]:
            # Rewind to the function name, since the call may itself be an assignment.
            position = term.start("bare") + len(term["bare"].rstrip(_WORD_CHARACTERS))
            break
        if term["quote"]:
            parts += _interpolate(text, *term.span("quoted"), constants)
        elif term["bare"] in constants:
            parts += constants[term["bare"]]
        elif is_first:
            parts += _interpolate(text, *term.span("bare"), constants)
            is_bare_word = parts == [term.span("bare")]
        if not (concat_match := _CONCATENATION.match(text, position)):
            break
        position, is_first = concat_match.end(), False
        if is_bare_word and concat_match[0].strip():
            parts, is_bare_word = [], False
    return list(dict.fromkeys(parts)), position, is_bare_word


def _interpolate(
    text: str, start: int, end: int, constants: dict[str, list[Part]]
) -> list[Part]:
    """Split a literal into its static spans, interleaved with the values of the variables it references."""
    parts, full_span = [], (start, end)
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        name = placeholder[1] or placeholder[2]
        if placeholder[1] or name in constants or placeholder.span() == full_span:
            parts += [(start, placeholder.start()), *constants.get(name, [])]
            start = placeholder.end()
    return [
        part
        for part in [*parts, (start, end)]
        if isinstance(part, int) or part[0] < part[1]
    ]
