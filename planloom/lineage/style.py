"""Options and naming conventions for mapping plans to catalog entities.

Names are SQL expressions over the ``domain`` column and a ``step`` struct (see ``steps``). ``step`` can be
either an exploded column or a lambda parameter.
"""

import re
from dataclasses import dataclass
from typing import Literal, NamedTuple


class KindNames(NamedTuple):
    type_stem: str
    display_stem: str
    display_has_domain: bool


# These match the catalog's existing names for each supported node kind.
KIND_NAMES = {
    "Project": KindNames("project", "project", False),
    "Filter": KindNames("filter", "filter", False),
    "Union": KindNames("union", "union", False),
    "LocalRelation": KindNames("LocalRelation", "local_relation", True),
    "LogicalRelation": KindNames("LogicalRelation", "logicalRelation", True),
}

LABEL = "concat(step.place.depth, '_', step.place.index)"
PARENT_LABEL = "concat(step.place.depth - 1, '_', step.place.parent_index)"


@dataclass(frozen=True)
class Style:
    """Naming and pruning options for the lineage graph.

    prefix: prepended to every type and entity name.
    labels: ``unique`` indexes a node within its tree level. ``sibling`` indexes it among its siblings, so names
        can collide between nodes at the same depth with different parents; the last node wins.
    unsupported: ``keep`` maps a node without a dedicated type to a generic process. ``prune`` drops the node
        and its subtree.
    """

    prefix: str = "lin"
    labels: Literal["unique", "sibling"] = "unique"
    unsupported: Literal["keep", "prune"] = "keep"

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.prefix):
            raise ValueError(
                f"The prefix must be a plain identifier, not {self.prefix!r}."
            )
        if self.labels not in ("unique", "sibling") or self.unsupported not in (
            "keep",
            "prune",
        ):
            raise ValueError(f"Unknown choice in {self}.")

    def type_name(self, stem: str) -> str:
        """Return the entity type name as plain text."""
        return f"{self.prefix}_spark_{stem}_type"

    @property
    def relationship_type(self) -> str:
        """The name of the parent-to-child relationship type, as plain text."""
        return f"{self.prefix}_x_{self.prefix}"

    @property
    def dataset_prefix(self) -> str:
        """The prefix shared by all dataset names, as plain text."""
        return f"{self.prefix}_spark_data_"

    def dataset_name(self, stem_sql: str) -> str:
        return f"concat('{self.dataset_prefix}', {stem_sql}, '@', domain)"

    @property
    def flow_name(self) -> str:
        return f"concat('{self.prefix}_spark_flow@', domain)"

    @property
    def flow_input(self) -> str:
        return self.dataset_name("'input'")

    @property
    def flow_output(self) -> str:
        return self.dataset_name("'output'")

    @property
    def process_name(self) -> str:
        return f"concat('{self.prefix}_', step.node.kind, '_', {LABEL}, '@', domain)"

    @property
    def parent_name(self) -> str:
        return f"concat('{self.prefix}_', step.place.parent_kind, '_', {PARENT_LABEL}, '@', domain)"

    @property
    def output_name(self) -> str:
        """SQL for a step's output dataset name: the link to its parent, or the flow output for the root."""
        return self.dataset_name(
            f"coalesce(concat({PARENT_LABEL}, '-', {LABEL}), 'output')"
        )

    @property
    def input_names(self) -> str:
        """SQL for a step's input dataset names: one link per child, or the flow input for a leaf."""
        link = self.dataset_name(
            f"concat({LABEL}, '-', step.place.depth + 1, '_', child)"
        )
        links = f"transform(step.place.child_indexes, child -> {link})"
        return (
            f"IF(size(step.place.child_indexes) > 0, {links}, array({self.flow_input}))"
        )

    @property
    def process_type(self) -> str:
        cases = (
            f"WHEN '{kind}' THEN '{self.type_name(names.type_stem)}'"
            for kind, names in KIND_NAMES.items()
        )
        return f"CASE step.node.kind {' '.join(cases)} ELSE '{self.type_name('process')}' END"

    @property
    def display_name(self) -> str:
        stem_cases = " ".join(
            f"WHEN '{kind}' THEN '{names.display_stem}'"
            for kind, names in KIND_NAMES.items()
        )
        kinds_with_domain = ", ".join(
            f"'{kind}'"
            for kind, names in KIND_NAMES.items()
            if names.display_has_domain
        )
        return (
            f"concat('{self.prefix}_', CASE step.node.kind {stem_cases} ELSE step.node.kind END, '_', {LABEL},"
            f" IF(step.node.kind IN ({kinds_with_domain}), '@' || domain, ''))"
        )


LOSSLESS = Style()

# For compatibility with catalogs that already use sibling labels and define only the five supported node kinds.
CLASSIC = Style(labels="sibling", unsupported="prune")
