"""A chat template whose output can always be parsed back into the original turns."""

import re
from collections.abc import Mapping
from typing import NamedTuple

# Opening and closing control tokens for each role.
ROLE_MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Control tokens for any other role: before the role name, between the name and the text, and after the text.
NAMED_ROLE_MARKS = ("[ROLE]", "[TEXT]", "[/ROLE]")


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurn(NamedTuple):
    opening: str
    body: str
    closing: str


class ChatTemplate:
    """Delimits turns with control tokens and escapes content where necessary, as in `&#91;INST]`.

    The grammar is `begin turn*`. A turn is an opening token, text and the matching closing token.
    Control tokens appear nowhere else, so content cannot terminate a turn or inject a new one.
    """

    def __init__(
        self,
        begin: str = "<s>",
        role_marks: Mapping[str, tuple[str, str]] = ROLE_MARKS,
        named_role_marks: tuple[str, str, str] = NAMED_ROLE_MARKS,
    ):
        self.begin = begin
        self._role_marks = dict(role_marks)
        self._named_role_marks = named_role_marks
        self._role_opened_by = {
            opening: role for role, (opening, _) in role_marks.items()
        }
        self.controls = {
            begin,
            *named_role_marks,
            *(token for tokens in role_marks.values() for token in tokens),
        }
        control_pattern = "|".join(
            map(
                re.escape, sorted(self.controls, key=lambda token: (-len(token), token))
            )
        )
        special_chars = sorted({"&", *"".join(self.controls)})
        code_point_pattern = "|".join(str(ord(char)) for char in special_chars)
        self._control = re.compile(f"({control_pattern})")
        self._escaped = re.compile(f"&#({code_point_pattern});")
        # Escaping levels, least to most aggressive: nothing, the first character of control tokens, also
        # that of literal escape sequences, and any character that could combine with an adjacent token.
        self._conflicts = (
            None,
            re.compile(f"(?s)(?={control_pattern})."),
            re.compile(f"(?s)(?={control_pattern}|&#(?:{code_point_pattern});)."),
            re.compile("|".join(map(re.escape, special_chars))),
        )

    def render(self, turn: Turn) -> RenderedTurn:
        """Render a turn using the lowest escaping level that round-trips through `parse`."""
        for escape_pattern in self._conflicts:
            role, body = (
                escape_pattern.sub(_escape, value) if escape_pattern else value
                for value in turn
            )
            role_prefix, role_suffix, closing = self._named_role_marks
            opening, closing = self._role_marks.get(
                turn.role, (role_prefix + role + role_suffix, closing)
            )
            if self._parses_to(self.begin + opening + body + closing, turn):
                return RenderedTurn(opening, body, closing)
        raise ValueError(
            f"the marks of the role {turn.role!r} cannot be told apart from others"
        )

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns. Raises ValueError if it does not match the grammar."""
        leading_text, *rest = self._control.split(rendered)
        segments = zip(rest[::2], rest[1::2])
        if leading_text or next(segments, None) != (self.begin, ""):
            raise ValueError(f"expected {self.begin!r} and then a turn")
        turns = []
        for token, text in segments:
            if token in self._role_opened_by:
                role = self._role_opened_by[token]
                closing = self._role_marks[role][1]
            else:
                role_prefix, role_suffix, closing = self._named_role_marks
                role, (next_token, text) = self.unescape(text), next(
                    segments, (None, "")
                )
                if (token, next_token) != (role_prefix, role_suffix):
                    raise ValueError(f"{token!r} opens no turn")
            if next(segments, None) != (closing, ""):
                raise ValueError(f"expected {closing!r} and then a turn or the end")
            turns.append(Turn(role, self.unescape(text)))
        return turns

    def unescape(self, body: str) -> str:
        """Decode the escape sequences in a rendered body."""
        return self._escaped.sub(lambda match: chr(int(match[1])), body)

    def _parses_to(self, rendered: str, turn: Turn) -> bool:
        try:
            return self.parse(rendered) == [turn]
        except ValueError:
            return False


def _escape(char: re.Match) -> str:
    return f"&#{ord(char[0])};"
