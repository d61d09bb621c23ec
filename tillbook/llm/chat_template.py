"""Declarative chat templates that define role order, turn formatting and loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from tillbook.errors import ConfigurationError

START = "start"
REJECTED = "rejected"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles that emits formatted text for each turn.

    ``transitions`` maps a state (initially ``start``) and a role to the next state. Any undefined
    transition leads permanently to ``rejected``. A conversation is valid if it ends in an
    ``accepting`` state.

    A turn consists of ``opening``, the role, a newline, the text, ``closing`` and ``separator``.
    The loss covers the text of ``loss_roles`` turns, plus their closing markers if
    ``loss_on_closing`` is set.
    """

    opening: str
    closing: str
    separator: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    loss_roles: frozenset[str]
    loss_on_closing: bool = False
    other_controls: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for control, marker in product(self.controls, (self.opening, self.closing)):
            if len(control) < 2 or "\\" in control or "\n" in control:
                raise ConfigurationError(
                    f"the control string {control!r} cannot be escaped"
                )
            if any(
                marker.startswith(control[offset:]) for offset in range(1, len(control))
            ):
                raise ConfigurationError(
                    f"a text could run into {marker!r} to form {control!r}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings reserved for the template."""
        return (self.opening, self.closing, *self.other_controls)

    def step(self, state: str, role: str) -> str:
        """Return the next state after a turn with the given role."""
        return self.transitions.get(state, {}).get(role, REJECTED)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format a turn as text segments, each paired with its loss mask flag."""
        is_loss_role = role in self.loss_roles
        escaped_role = self.escape(role).replace("\n", "\\\n")
        return [
            (f"{self.opening}{escaped_role}\n", False),
            (self.escape(text), is_loss_role),
            (self.closing, is_loss_role and self.loss_on_closing),
            (self.separator, False),
        ]

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into ``(role, text)`` pairs using only the turn markers."""
        turns, offset = [], 0
        while offset < len(formatted):
            if not (match := self._turn.match(formatted, offset)):
                raise ValueError(f"no turn starts at character {offset}")
            turns.append((self.unescape(match[1]), self.unescape(match[2])))
            offset = match.end()
        return turns

    @cached_property
    def _control_start(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in self.controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _turn(self) -> re.Pattern:
        opening, closing, separator = map(
            re.escape, (self.opening, self.closing, self.separator)
        )
        role_pattern = r"((?:\\.|[^\\\n])*+)\n"
        return re.compile(
            f"{opening}{role_pattern}(?>(.*?){closing}){separator}", re.DOTALL
        )


CHATML = ChatTemplate(
    opening="<|im_start|>",
    closing="<|im_end|>",
    separator="\n",
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    accepting=frozenset({"answered"}),
    loss_roles=frozenset({"assistant"}),
    other_controls=("<|endoftext|>",),
)
