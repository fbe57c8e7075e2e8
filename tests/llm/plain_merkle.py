"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from hashlib import sha256

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, fan_out):
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fan_out], pos % fan_out
            proof.append(
                {"left": "".join(group[:offset]), "right": "".join(group[offset + 1 :])}
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return the root hash and each row's id, leaf hash, subroot and proof."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_leaf(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        build_merkle_tree(list(map(hash_leaf, group)), fan_out)
        for group in rows_by_source
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, [
        {
            "doc_id": row[0],
            "leaf": hash_leaf(row),
            "subroot": subroot,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
