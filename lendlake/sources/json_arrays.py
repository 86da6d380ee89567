"""Incrementally split a JSON array into raw element strings without loading the whole array into memory."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

_READ_AHEAD = 256 * 1024
# Maximum length of a non-string token truncated at the end of the buffer.
_MAX_PARTIAL_TOKEN_LENGTH = 16
_PUNCTUATION = re.compile(r"[ \t\r\n]*+([\[,\]]?)[ \t\r\n]*+")
_BRACKET_OR_STRING = re.compile(r'[\[\]{}]|"(?:[^"\\]++|\\.)*+"?', re.DOTALL)


def iter_array_elements(text: TextIO) -> Iterator[tuple[str, bool]]:
    """Yield ``(raw_json, has_duplicate_key)`` per element. Raise ``ValueError`` unless the input is a single array."""
    scanner = _Scanner()
    buffer = ""
    position = 0
    expected = "["
    at_eof = False
    while True:
        delimiter = _PUNCTUATION.match(buffer, position)
        closing = (
            _PUNCTUATION.match(buffer, delimiter.end())
            if delimiter[1] == expected == "["
            else delimiter
        )
        is_closed = closing[1] == "]" and (closing is not delimiter or expected == ",")
        try:
            if is_closed and closing.end() == len(buffer) and at_eof:
                return
            if is_closed or delimiter[1] != expected:
                raise json.JSONDecodeError("Expecting one array", "", closing.end())
            end = scanner.skip_value(buffer, delimiter.end())
            if not at_eof and end > len(buffer) - _MAX_PARTIAL_TOKEN_LENGTH:
                raise json.JSONDecodeError("Possibly cut short", "", end)
        except json.JSONDecodeError as error:
            if (
                at_eof
                or error.pos < len(buffer) - _MAX_PARTIAL_TOKEN_LENGTH
                and not error.msg.startswith("Unterminated")
            ):
                raise
            chunk = text.read(read_size := max(_READ_AHEAD, len(buffer) - position))
            buffer, position, at_eof = (
                buffer[position:] + chunk,
                0,
                len(chunk) < read_size,
            )
        else:
            yield buffer[delimiter.end() : end], scanner.repeats_key
            position, expected = end, ","


class _Scanner:
    """Validates JSON with Python's decoder without constructing values, so numbers of any length are accepted."""

    def __init__(self):
        hooks = {
            "parse_int": len,
            "parse_float": len,
            "parse_constant": int,
            "object_pairs_hook": self._note_keys,
        }
        self._decoder = json.JSONDecoder(**hooks)
        self.repeats_key = False

    def skip_value(self, text: str, start: int) -> int:
        self.repeats_key = False
        try:
            return self._decoder.raw_decode(text, start)[1]
        except RecursionError:
            return self._skip_deep_value(text, start)

    def _note_keys(self, pairs: list[tuple[str, object]]) -> None:
        if len(dict(pairs)) < len(pairs):
            self.repeats_key = True

    def _skip_deep_value(self, text: str, position: int) -> int:
        """Avoid recursion by validating each container as it closes, with nested containers replaced by null."""
        stack = [[]]
        for token in _BRACKET_OR_STRING.finditer(text, position):
            stack[-1].append(text[position : token.start()])
            position = token.end()
            if token[0] in ("[", "{"):
                stack.append([])
            stack[-1].append(token[0])
            if token[0] in ("]", "}"):
                self._decoder.decode("".join(stack.pop()))
                stack[-1].append(" null ")
                if len(stack) == 1:
                    return position
        raise json.JSONDecodeError("Unterminated container", "", len(text))
