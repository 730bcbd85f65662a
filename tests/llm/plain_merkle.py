"""In-memory reference implementation of the Merkle manifest, used to verify the distributed one."""

import hashlib
from itertools import batched, groupby

from spendlink.llm.merkle_manifest import DOCUMENT_FIELDS


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row.get(field) for field in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root of the given leaves and an inclusion proof for each leaf."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], slot = divmod(positions[leaf_index], fanout)
            proof.append(
                (
                    slot,
                    [
                        node
                        for i, node in enumerate(sibling_groups[positions[leaf_index]])
                        if i != slot
                    ],
                )
            )
        nodes = [digest(*siblings) for siblings in sibling_groups]
    return nodes[0], proofs


def build_reference_manifest(rows: list[dict], fanout: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, language subtree root, Merkle root and inclusion proof."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row.get("lang"), row.get("doc_id")
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    lang_groups = [
        list(lang_rows)
        for _, lang_rows in groupby(
            sorted(rows, key=sort_key), lambda row: row.get("lang")
        )
    ]
    subtrees = [
        build_tree(list(map(leaf, lang_rows)), fanout) for lang_rows in lang_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, leaf(row), subroot, root, proof + subroot_proof)
        for lang_rows, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(lang_rows, proofs)
    ]
