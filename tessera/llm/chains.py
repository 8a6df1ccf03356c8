"""Forward-backward sums over many short token chains at once."""

from __future__ import annotations

import numpy as np


def stretches(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (bounds ``first``) into stretches of at most ``length`` tokens.

    Returns each stretch's text, the position of its tokens (rows padded with 0) and
    which of them are real.
    """
    counts = np.diff(first)
    pieces = -(-counts // length)
    text = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (first[text] + nth * length)[:, None] + np.arange(length)
    real = at < first[text + 1][:, None]
    return text, np.where(real, at, 0), real


def borders(start: np.ndarray, move: np.ndarray, fit: np.ndarray, real: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch of a text needs to know of the others: state shares before it, and weights after it.

    With them ``forward_backward`` gives the sums of whole texts. For few states, as a
    stretch is summed up by how each state before it leads to each state at its end.
    """
    rows, steps, states = fit.shape
    through = np.eye(states) * fit[:, 0, None, :]
    for step in range(1, steps):
        going = np.flatnonzero(real[:, step])
        further = through[going] @ move * fit[going, step, None, :]
        through[going] = further / further.sum(axis=(1, 2), keepdims=True)
    before, after = np.empty((rows, states)), np.ones((rows, states))
    nth = np.arange(rows) - np.searchsorted(text, text)
    before[nth == 0] = start
    end = np.empty((rows, states))
    for at in range(nth.max(initial=-1) + 1):
        now = np.flatnonzero(nth == at)
        if at:
            before[now] = end[now - 1] @ move
        end[now] = (before[now, None, :] @ through[now])[:, 0]
        end[now] /= end[now].sum(axis=1, keepdims=True)
    for at in range(nth.max(initial=0), 0, -1):
        now = np.flatnonzero(nth == at)
        after[now - 1] = (through[now] @ after[now, :, None])[:, :, 0] @ move.T
        after[now - 1] /= (after[now - 1] * end[now - 1]).sum(axis=1, keepdims=True)
    return before, after


def forward_backward(start: np.ndarray, move: np.ndarray, fit: np.ndarray, real: np.ndarray,
                     after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Posterior state shares of every token, and the summed moves between states.

    ``fit[row, step]`` says how well each state fits the token there. Sums are scaled at
    every step, so long chains don't underflow.
    """
    rows, steps, states = fit.shape
    fit = np.ascontiguousarray(fit.swapaxes(0, 1))  # one step's values lie together
    real = np.ascontiguousarray(real.T)[:, :, None]
    ahead = np.empty_like(fit)
    scale = np.ones((steps, rows, 1), fit.dtype)
    now = np.broadcast_to(start, (rows, states)).astype(fit.dtype)
    for step in range(steps):
        now = (now if step == 0 else ahead[step - 1] @ move) * fit[step]
        total = now.sum(axis=1, keepdims=True)
        scale[step] = np.where(real[step], total, 1)
        ahead[step] = now / np.where(total > 0, total, 1)
    behind = np.broadcast_to(after, (rows, states)).astype(fit.dtype)
    moves = np.zeros((states, states))
    share = np.empty_like(fit)
    for step in range(steps - 1, -1, -1):
        share[step] = ahead[step] * behind * real[step]
        if step:
            back = np.where(real[step], fit[step] * behind / scale[step], 0)
            moves += move * (ahead[step - 1].T @ back)
            behind = np.where(real[step], back @ move.T, after)
    return share.swapaxes(0, 1), moves
