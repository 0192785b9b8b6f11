"""Deep-shallow sorting of byte strings, and which parts of them another string shares.

Multikey quicksort orders strings by their first bytes.  Strings still equal at a shallow depth usually
share a long prefix, which reading byte by byte would make slow; they go into a blind trie instead, which
stores only branching depths and reads each string once.
"""

from __future__ import annotations

from bisect import bisect_left

SHALLOW = 8


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that are equal."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def byte_at(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[int]:
    """``members`` ordered by their strings.

    An inner node is [depth, {byte: child}], a leaf the list of members with equal strings.  A new string
    first follows its bytes at the branching depths blindly to some leaf, then branches off where it
    really differs from that leaf's string.
    """
    root: list | None = None
    for m in members:
        s = strings[m]
        if root is None:
            root = [-1, [m]]
            continue
        node, path = root, []
        while node[0] >= 0:
            path.append(node)
            node = node[1].get(byte_at(s, node[0])) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        depth = common_prefix(s, other)
        if depth == len(s) == len(other):
            node[1].append(m)
            continue
        above = None
        below = root
        while below[0] >= 0 and below[0] < depth:
            above = below
            below = below[1][byte_at(s, below[0])]
        if below[0] == depth:
            below[1][byte_at(s, depth)] = [-1, [m]]
            continue
        branch = [depth, {byte_at(other, depth): below, byte_at(s, depth): [-1, [m]]}]
        if above is None:
            root = branch
        else:
            above[1][byte_at(s, above[0])] = branch
    out, stack = [], [root] if root else []
    while stack:
        node = stack.pop()
        if node[0] < 0:
            out += node[1]
        else:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
    return out


def deep_shallow_order(strings: list[bytes], skip: int = 0) -> list[int]:
    """Positions of ``strings`` in byte order; all must agree in their first ``skip`` bytes."""
    out: list[int] = []
    stack = [(list(range(len(strings))), skip)]
    while stack:
        members, depth = stack.pop()
        if len(members) < 2:
            out += members
        elif depth >= skip + SHALLOW:
            out += blind_trie_order(strings, members)
        else:
            keys = [byte_at(strings[m], depth) for m in members]
            pivot = sorted(keys)[len(keys) // 2]
            equal = [m for m, k in zip(members, keys, strict=True) if k == pivot]
            stack.append(([m for m, k in zip(members, keys, strict=True) if k > pivot], depth))
            stack.append((equal, depth + 1 if pivot >= 0 else skip + SHALLOW))
            stack.append(([m for m, k in zip(members, keys, strict=True) if k < pivot], depth))
    return out


def shared_stretches(left: list[bytes], right: list[bytes], length: int, skip: int = 0) -> list[list[tuple[int, int]]]:
    """Where strings around a common point repeat: (bytes before, bytes after) of the point, per string.

    String i is the reverse of ``left[i]`` followed by ``right[i]``.  Listed are stretches of at least
    ``length`` bytes across the point that another string has at the same place; together they cover
    every byte that such stretches cover.

    Strings are merged into sets by falling common left context.  Inside a set, the best partner of a
    string to the right is its neighbour in the order of right contexts, so only new neighbours are compared.
    """
    count = len(left)
    found: list[list[tuple[int, int]]] = [[] for _ in range(count)]
    by_right = deep_shallow_order(right, skip)
    rank = [0] * count
    for r, m in enumerate(by_right):
        rank[m] = r
    by_left = deep_shallow_order(left)
    shared = [common_prefix(left[a], left[b]) for a, b in zip(by_left, by_left[1:], strict=False)]
    sets = [[rank[m]] for m in by_left]
    home = list(range(count))

    def top(i: int) -> int:
        while home[i] != i:
            home[i] = home[home[i]]
            i = home[i]
        return i

    for i in sorted(range(count - 1), key=lambda i: -shared[i]):
        before = shared[i]
        a, b = top(i), top(i + 1)
        if len(sets[a]) < len(sets[b]):
            a, b = b, a
        large = sets[a]
        for r in sets[b]:
            at = bisect_left(large, r)
            for other in large[max(0, at - 1):at + 1]:
                x, y = by_right[r], by_right[other]
                after = common_prefix(right[x], right[y])
                if before + after >= length:
                    found[x].append((before, after))
                    found[y].append((before, after))
            large.insert(at, r)
        sets[b] = []
        home[b] = a
    return found
