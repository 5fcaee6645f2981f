"""A small gated recurrent word model in numpy, trained by truncated backpropagation.

The output softmax is factored: first the group of the next token, then the token within its
group. Words outside the vocabulary belong to open classes by their ending, which are tokens
too; the caller supplies the probability of such a word within its class.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
WINDOW = 32
PER_GROUP = 64
SIDE_BY_SIDE = 256  # texts scored at once, few enough for their states to stay in the cache
STREAMS = 128  # texts learned from at once, at most
SQUARINGS = 8


def exponentials(scores: np.ndarray) -> np.ndarray:
    """exp of all scores, in place, as (1 + x / n) ** n for n = 256.

    That takes a third of the time of np.exp. Shares of such values add up to 1 as well.
    """
    scores *= np.float32(1 / 2**SQUARINGS)
    scores += np.float32(1)
    for _ in range(SQUARINGS):
        np.multiply(scores, scores, out=scores)
    return scores


class GatedModel:
    """Parameters are one flat vector, so models trained apart are easy to average.

    Tokens: 0 ends a text; 1 to `words` are vocabulary words, by falling frequency; the
    rest are open classes, which begin a group of their own.
    """

    def __init__(self, words: int, endings: int, weights: np.ndarray | None = None):
        self.closed = words + 1
        self.tokens = self.closed + endings
        self.gap = -self.closed % PER_GROUP  # places left free before the open classes
        self.groups = -(-(self.tokens + self.gap) // PER_GROUP)
        shapes = {
            "inputs": (self.tokens, 3 * HIDDEN),
            "state": (HIDDEN, 3 * HIDDEN),
            "groups": (HIDDEN, self.groups),
            "group_bias": (self.groups,),
            "members": (self.groups, HIDDEN, PER_GROUP),
            "member_bias": (self.groups, PER_GROUP),
        }
        total = sum(int(np.prod(s)) for s in shapes.values())
        if weights is None:
            random = np.random.default_rng(7)
            weights = random.normal(0, 0.08, total).astype(np.float32)
        self.weights = weights
        self.parts = self.split(weights, shapes)
        self.shapes = shapes
        # Free places get the score whose exponential is 0.
        self.absent = np.zeros((self.groups, PER_GROUP), np.float32)
        self.absent.reshape(-1)[self.closed : self.closed + self.gap] = -(2**SQUARINGS)
        self.absent.reshape(-1)[self.tokens + self.gap :] = -(2**SQUARINGS)
        self.squares = np.full(total, 1e-3, np.float32)  # of all changes so far, for the step sizes

    @staticmethod
    def split(flat: np.ndarray, shapes: dict[str, tuple]) -> dict[str, np.ndarray]:
        parts, at = {}, 0
        for name, shape in shapes.items():
            size = int(np.prod(shape))
            parts[name] = flat[at : at + size].reshape(shape)
            at += size
        return parts

    def run(self, tokens: np.ndarray, state: np.ndarray, training: bool = False) -> tuple[np.ndarray, ...]:
        """States before and after each row of `tokens` (steps x texts), gates, fresh and own parts.

        There is one more state than steps. Only `training` needs the other parts of every step.
        """
        steps, width = tokens.shape
        kept = steps if training else 1
        states = np.empty((steps + 1, width, HIDDEN), np.float32)
        gates = np.empty((kept, width, 2 * HIDDEN), np.float32)
        fresh = np.empty((kept, width, HIDDEN), np.float32)
        own = np.empty((kept, width, 3 * HIDDEN), np.float32)
        given = np.empty((width, 3 * HIDDEN), np.float32)
        states[0] = state
        inputs, recurrent = self.parts["inputs"], self.parts["state"]
        for step, row in enumerate(tokens):
            k = step if training else 0
            before, after, gate, new = states[step], states[step + 1], gates[k], fresh[k]
            np.take(inputs, row, axis=0, out=given, mode="clip")
            past = np.matmul(before, recurrent, out=own[k])
            np.add(given[:, : 2 * HIDDEN], past[:, : 2 * HIDDEN], out=gate)
            # The logistic function, by way of the faster tanh.
            gate *= np.float32(0.5)
            np.tanh(gate, out=gate)
            gate *= np.float32(0.5)
            gate += np.float32(0.5)
            np.multiply(gate[:, HIDDEN:], past[:, 2 * HIDDEN :], out=new)
            new += given[:, 2 * HIDDEN :]
            np.tanh(new, out=new)
            np.subtract(before, new, out=after)
            after *= gate[:, :HIDDEN]
            after += new
        return states, gates, fresh, own

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradient=None) -> np.ndarray:
        """Natural log of each target's probability, rows of `states` giving the context.

        With a gradient of zeros given, sets it to that of the summed negative logs and
        returns the gradient by state instead.
        """
        parts = self.parts
        places = np.where(targets < self.closed, targets, targets + self.gap)
        groups, places = np.divmod(places, PER_GROUP)
        rows = np.arange(len(targets))
        ones = np.ones(max(len(rows), self.groups, PER_GROUP), np.float32)  # for quick sums
        # States lie between -1 and 1 and weights stay small, so no score can overflow.
        scores = states @ parts["groups"]
        scores += parts["group_bias"]
        shares = exponentials(scores)
        shares /= (shares @ ones[: self.groups])[:, None]
        if gradient is None:
            logs = np.log(shares[rows, groups])
        else:
            shares[rows, groups] -= 1
            np.matmul(states.T, shares, out=gradient["groups"])
            np.matmul(ones[: len(rows)], shares, out=gradient["group_bias"])
            by_state = shares @ parts["groups"].T
        # Targets of a group lie side by side, so that only products are taken group by group.
        order = np.argsort(groups.astype(np.int16), kind="stable")
        bounds = np.searchsorted(groups[order], np.arange(self.groups + 1))
        found = np.flatnonzero(np.diff(bounds)).tolist()
        runs = [(k, slice(bounds[k], bounds[k + 1])) for k in found]
        contexts, places = states[order], places[order]
        biases = parts["member_bias"] + self.absent
        scores = np.empty((len(order), PER_GROUP), np.float32)
        for k, run in runs:
            np.matmul(contexts[run], parts["members"][k], out=scores[run])
            scores[run] += biases[k]
        shares = exponentials(scores)
        shares /= (shares @ ones[:PER_GROUP])[:, None]
        if gradient is None:
            logs[order] += np.log(shares[rows, places])
            return logs
        shares[rows, places] -= 1
        back = np.empty_like(contexts)
        for k, run in runs:
            np.matmul(contexts[run].T, shares[run], out=gradient["members"][k])
            np.matmul(ones[: run.stop - run.start], shares[run], out=gradient["member_bias"][k])
            np.matmul(shares[run], parts["members"][k].T, out=back[run])
        by_state[order] += back
        return by_state

    def train(self, texts: list[np.ndarray], rate: float = 0.25) -> np.ndarray:
        """One pass over the texts, laid end to end in parallel streams; the new weights.

        The state is carried from window to window, errors flow back within one window. Few
        texts make fewer streams, so that the weights still change often.
        """
        joined = np.concatenate([np.zeros(1, np.int64), *texts])
        if len(joined) < 2:
            return self.weights
        streams = min(STREAMS, 1 + len(joined) // (50 * WINDOW))
        # The last stream is filled up from the beginning, so that no token is left out.
        length = -(-(len(joined) - 1) // streams)
        given = np.ascontiguousarray(np.resize(joined[:-1], (streams, length)).T)
        wanted = np.ascontiguousarray(np.resize(joined[1:], (streams, length)).T)
        # Only the inputs of words that occur in a window change with it.
        inputs = self.parts["inputs"]
        input_squares = self.squares[: inputs.size].reshape(inputs.shape)
        others, squares = self.weights[inputs.size :], self.squares[inputs.size :]
        flat, spare = np.empty_like(others), np.empty_like(others)
        gradient = self.split(flat, {k: v for k, v in self.shapes.items() if k != "inputs"})
        ones = np.ones(streams * WINDOW, np.float32)
        state = np.zeros((streams, HIDDEN), np.float32)
        for start in range(0, length, WINDOW):
            tokens, targets = given[start : start + WINDOW], wanted[start : start + WINDOW]
            flat[:] = 0
            states, gates, fresh, own = self.run(tokens, state, training=True)
            before, after, own = states[:-1], states[1:], own[:, :, 2 * HIDDEN :]
            keep, reset = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
            by_state = self.log_probabilities(
                after.reshape(-1, HIDDEN), targets.ravel(), gradient
            ).reshape(after.shape)
            # How the gates and the fresh state answer to a change of the next state.
            by_fresh = (1 - keep) * (1 - fresh * fresh)
            slopes = np.empty((*tokens.shape, 3, HIDDEN), np.float32)
            slopes[:, :, 0] = (before - fresh) * keep * (1 - keep)
            slopes[:, :, 1] = by_fresh * own * reset * (1 - reset)
            slopes[:, :, 2] = by_fresh * reset
            back = np.zeros_like(state)
            totals = np.empty_like(after)
            by_own = np.empty_like(slopes)
            turned = np.ascontiguousarray(self.parts["state"].T)
            for step in range(len(tokens) - 1, -1, -1):
                total = np.add(back, by_state[step], out=totals[step])
                np.multiply(slopes[step], total[:, None], out=by_own[step])
                back = by_own[step].reshape(streams, -1) @ turned
                back += total * keep[step]
            by_own = by_own.reshape(-1, 3 * HIDDEN)
            np.matmul(before.reshape(-1, HIDDEN).T, by_own, out=gradient["state"])
            by_input = by_own
            by_input[:, 2 * HIDDEN :] = (totals * by_fresh).reshape(-1, HIDDEN)
            order = np.argsort(tokens.ravel(), kind="stable")
            seen, first, times = np.unique(tokens.ravel()[order], return_index=True, return_counts=True)
            by_input = by_input[order]
            change = by_input[first]
            for k in np.flatnonzero(times > 1).tolist():
                np.matmul(ones[: times[k]], by_input[first[k] : first[k] + times[k]], out=change[k])
            scale = np.float32(np.sqrt(targets.size))
            change /= scale
            sums = input_squares[seen] + change * change
            input_squares[seen] = sums
            inputs[seen] -= np.float32(rate) * change / np.sqrt(sums)
            flat /= scale
            np.multiply(flat, flat, out=spare)
            squares += spare
            np.sqrt(squares, out=spare)
            flat *= np.float32(rate)
            flat /= spare
            others -= flat
            state = states[-1]
        return self.weights

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of each whole text, which ends with token 0.

        Texts run side by side, longest first; states are carried across windows.
        """
        totals = np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        for at in range(0, len(order), SIDE_BY_SIDE):
            group = order[at : at + SIDE_BY_SIDE]
            sizes = np.array([len(texts[k]) for k in group])
            state = np.zeros((len(group), HIDDEN), np.float32)
            for start in range(0, int(sizes[0]), WINDOW):
                alive = int(np.searchsorted(-sizes, -start, side="left"))
                steps = int(min(WINDOW, sizes[0] - start))
                targets = np.zeros((steps, alive), np.int64)
                given = np.zeros((steps, alive), np.int64)
                real = np.arange(start, start + steps)[:, None] < sizes[None, :alive]
                for column, k in enumerate(group[:alive]):
                    part = texts[k][start : start + steps]
                    targets[: len(part), column] = part
                    before = texts[k][max(0, start - 1) : start + steps - 1]
                    given[(start == 0) : (start == 0) + len(before), column] = before[: steps - (start == 0)]
                states = self.run(given, state[:alive])[0]
                logs = np.zeros(real.shape)
                logs[real] = self.log_probabilities(states[1:][real], targets[real])
                totals[group[:alive]] += logs.sum(axis=0)
                state = states[-1]
        return totals
