"""Pure-Python reference Merkle tree that recomputes every parent hash from scratch."""

import hashlib
from itertools import groupby


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    values = (doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root of `nodes` and each node's path, as one (slot, sibling group) pair per level."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for position, path in zip(positions, paths):
            path.append((position % fan_out, groups[position // fan_out]))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], paths


class ReferenceMerkleTree:
    def __init__(self, docs: list[dict], fan_out: int = 16):
        def source_key(doc: dict) -> tuple:
            return doc.get("source") is not None, (doc.get("source") or "").encode()

        docs = sorted(
            docs,
            key=lambda doc: (
                source_key(doc),
                doc["doc_id"] is not None,
                doc["doc_id"],
                leaf_of(doc),
            ),
        )
        source_groups = [
            list(source_docs) for _, source_docs in groupby(docs, source_key)
        ]
        subtrees = [
            climb(list(map(leaf_of, source_docs)), fan_out)
            for source_docs in source_groups
        ]
        self.root, subroot_paths = climb([subroot for subroot, _ in subtrees], fan_out)
        self.places = {}
        for source_docs, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        ):
            for doc, path in zip(source_docs, paths):
                self.places.setdefault(doc["doc_id"], []).append(
                    (leaf_of(doc), subroot, path + subroot_path)
                )

    def report(self, doc: dict) -> tuple:
        """Return the expected audit row: ID, leaf, subroot, root, proof digest, recomputed root and verified flag."""
        if doc["doc_id"] not in self.places:
            return doc["doc_id"], None, None, None, None, None, False
        digest, siblings = leaf_of(doc), []
        leaf, subroot, path = min(
            self.places[doc["doc_id"]], key=lambda entry: entry[0] != digest
        )
        for slot, group in path:
            digest, siblings = (
                sha256_hex(*group[:slot], digest, *group[slot + 1 :]),
                siblings + group[:slot] + group[slot + 1 :],
            )
        return (
            doc["doc_id"],
            leaf,
            subroot,
            self.root,
            sha256_hex(*siblings),
            digest,
            digest == self.root,
        )
