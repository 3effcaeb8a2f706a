"""Resolve the subset of CSS that controls text visibility and spacing.

Rules match on the tag, class, id and attributes of an element and its ancestors. Precedence is by
importance, then specificity, then source order. Some rules depend on context that is unavailable
here, such as the viewport width or an element's siblings. These may reveal text but never hide it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from cardloom.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_SELECTOR_PART = re.compile(
    r"""(?P<name> [.#]? (?: \\. | [\w-] )++ )
      | \[ \s*+ (?P<attribute> [\w-]++ ) \s*+ (?: = \s*+ ["']? (?P<value> [^]["']*+ ) ["']? )? \]
      | (?P<pseudo> ::? [\w-]++ ) (?: \( (?: [^()]++ | \( [^()]*+ \) )*+ \) )?
      | \s*+ (?P<joint> [>+~,] ) \s*+ | (?P<space> \s++ ) | (?P<any> \* ) | \[ [^][]*+ \] | . """,
    re.VERBOSE,
)
# Pseudo-elements, and pseudo-classes that only apply after user interaction.
_IGNORED_PSEUDO_SELECTOR = re.compile(
    r"::|:(?:after|before|first-l|active|focus|hover|target|visited)"
)
_SCREEN_MEDIA = re.compile(r"|(?:only )?(?:all|screen)|not print")
_NON_SCREEN_MEDIA = re.compile(r"(?:only )?(?:print|speech)\b.*|not (?:all|screen)")
_GROUPING_RULES = ("@container", "@layer", "@scope", "@supports")
_NO, _MAYBE, _YES = range(3)


@dataclass(eq=False)
class _Step:
    """A compound selector for one element; ``then`` is the next step, for a child or descendant."""

    names: set[str] = field(default_factory=set)
    attributes: dict[str, str | None] = field(default_factory=dict)
    is_of_child: bool = False
    then: "_Step | None" = None
    # Set on a selector's last step: (importance, specificity, source order, property, value).
    declarations: list[tuple] = field(default_factory=list)

    def fits(self, names: set[str], attributes: dict[str, str]) -> bool:
        return self.names <= names and all(
            name in attributes and value in (None, attributes[name])
            for name, value in self.attributes.items()
        )


class StyleRules:
    """CSS rules parsed from style sheets, each paired with its ``media`` attribute."""

    def __init__(self, sheets: list[tuple[str, str]]):
        self._first_steps: dict[str, list[_Step]] = {}
        rules = (
            rule
            for media, sheet in sheets
            for rule in _parse_rules(sheet, _evaluate_media_queries(media))
        )
        for rule_index, (selectors, declarations, applies) in enumerate(rules):
            for first, last, specificity, certainty in _parse_selectors(selectors):
                last.declarations = [
                    (bool(important), specificity, (rule_index, index), name, value)
                    for index, (name, value, important) in enumerate(declarations)
                    if min(applies, certainty) + _makes_visible(name, value) >= _YES
                ]
                if last.declarations:
                    self._first_steps.setdefault(
                        min(first.names, default="*"), []
                    ).append(first)

    def of(
        self, element: Element, pending_steps: frozenset
    ) -> tuple[dict[str, str], frozenset]:
        """Return an element's own properties and the pending selector steps for its children."""
        attributes, declarations = element.attributes, []
        if self._first_steps:
            names = {"*", element.tag, "#" + attributes.get("id", "")}
            names.update(f".{name}" for name in attributes.get("class", "").split())
            first_steps = (
                step for name in names for step in self._first_steps.get(name, ())
            )
            matched = [
                step
                for step in (*pending_steps, *first_steps)
                if step.fits(names, attributes)
            ]
            declarations = [
                declaration for step in matched for declaration in step.declarations
            ]
            descendant_steps = (step for step in pending_steps if not step.is_of_child)
            pending_steps = frozenset(
                [*descendant_steps, *(step.then for step in matched if step.then)]
            )
        if "style" in attributes:
            inline = enumerate(_DECLARATION.findall(attributes["style"].lower()))
            declarations += [
                (bool(important), (1,), (index,), name, value)
                for index, (name, value, important) in inline
            ]
        return {name: value for *_, name, value in sorted(declarations)}, pending_steps


def _makes_visible(name: str, value: str) -> bool:
    return (name, value) == ("visibility", "visible") or (
        name == "display" and value != "none"
    )


def _evaluate_media_queries(media: str) -> int:
    """Return whether a media query list applies to screens: ``_YES``, ``_NO`` or ``_MAYBE``."""
    queries = [" ".join(query.split()) for query in media.lower().split(",")]
    if any(map(_SCREEN_MEDIA.fullmatch, queries)):
        return _YES
    return _NO if all(map(_NON_SCREEN_MEDIA.fullmatch, queries)) else _MAYBE


def _parse_rules(
    sheet: str, sheet_applies: int
) -> Iterator[tuple[str, list[tuple], int]]:
    """Yield each rule's selectors, its declarations, and whether its enclosing blocks apply."""
    parts = re.split("([{}])", _COMMENT.sub("", sheet))
    blocks = [("@", sheet_applies)]
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if prelude.lower().startswith("@media"):
                block_applies = _evaluate_media_queries(prelude[len("@media") :])
            elif prelude.startswith("@"):
                block_applies = (
                    _MAYBE if prelude.lower().startswith(_GROUPING_RULES) else _NO
                )
            else:
                block_applies = _YES if blocks[-1][0].startswith("@") else _MAYBE
            blocks.append((prelude, min(block_applies, blocks[-1][1])))
        elif len(blocks) > 1:
            prelude, block_applies = blocks.pop()
            if not prelude.startswith("@") and (
                declarations := _DECLARATION.findall(text.lower())
            ):
                yield prelude, declarations, block_applies


def _parse_selectors(selector_list: str) -> Iterator[tuple[_Step, _Step, tuple, int]]:
    """Yield each selector's first and last step, its specificity, and the certainty of a match."""
    steps = [_Step()]
    specificity = [0, 0, 0, 0]
    certainty = _YES
    for part in _SELECTOR_PART.finditer(selector_list.replace(":root", "html") + ","):
        if name := part["name"]:
            steps[-1].names.add(
                name.replace("\\", "") if name[0] in "#." else name.lower()
            )
            specificity[{"#": 1, ".": 2}.get(name[0], 3)] += 1
        elif part["attribute"]:
            steps[-1].attributes[part["attribute"].lower()] = part["value"]
            specificity[2] += 1
        elif part["space"] or part["joint"] == ">":
            steps[-1].then = _Step(is_of_child=not part["space"])
            steps.append(steps[-1].then)
        elif part["joint"] == ",":
            if any(specificity) or steps[-1].names:
                yield steps[0], steps[-1], tuple(specificity), certainty
            steps = [_Step()]
            specificity = [0, 0, 0, 0]
            certainty = _YES
        elif part["joint"]:
            steps[-1].names, steps[-1].attributes, certainty = (
                set(),
                {},
                min(certainty, _MAYBE),
            )
        elif part["any"]:
            steps[-1].names.add("*")
        else:
            certainty = min(
                certainty,
                _NO if _IGNORED_PSEUDO_SELECTOR.match(part["pseudo"] or "") else _MAYBE,
            )
            specificity[2] += 1
