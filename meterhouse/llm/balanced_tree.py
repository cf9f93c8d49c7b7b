"""An AVL tree with O(log n) insertion and ceiling removal, used for best-fit bin packing."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    lower: "_Node | None"
    key: Any
    higher: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(lower: _Node | None, key: Any, higher: _Node | None) -> _Node:
    return _Node(lower, key, higher, max(_height(lower), _height(higher)) + 1)


def _rebalance(lower: _Node | None, key: Any, higher: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if needed to restore balance."""
    balance_factor = _height(lower) - _height(higher)
    if balance_factor > 1:
        outer, pivot, inner, _ = lower
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, higher))
        return _make_node(
            _make_node(outer, pivot, inner.lower),
            inner.key,
            _make_node(inner.higher, key, higher),
        )
    if balance_factor < -1:
        inner, pivot, outer, _ = higher
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(lower, key, inner), pivot, outer)
        return _make_node(
            _make_node(lower, key, inner.lower),
            inner.key,
            _make_node(inner.higher, pivot, outer),
        )
    return _make_node(lower, key, higher)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _Node(None, key, None, 1)
    if key < node.key:
        return _rebalance(_insert(node.lower, key), node.key, node.higher)
    return _rebalance(node.lower, node.key, _insert(node.higher, key))


def _pop_ceiling(node: _Node | None, min_key: Any) -> tuple[Any, _Node | None]:
    """Return the smallest key >= `min_key` (or None) and the tree with that key removed."""
    if node is None:
        return None, None
    if node.key < min_key:
        ceiling, higher = _pop_ceiling(node.higher, min_key)
        return ceiling, _rebalance(node.lower, node.key, higher)
    ceiling, lower = _pop_ceiling(node.lower, min_key)
    if ceiling is not None:
        return ceiling, _rebalance(lower, node.key, node.higher)
    successor, higher = _pop_ceiling(node.higher, min_key)
    return node.key, (
        lower if successor is None else _rebalance(lower, successor, higher)
    )


class BalancedTree:
    """A sorted collection of comparable keys."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, min_key: Any) -> Any:
        """Remove and return the smallest key >= `min_key`, or return None if there is no such key."""
        ceiling, self._root = _pop_ceiling(self._root, min_key)
        return ceiling
