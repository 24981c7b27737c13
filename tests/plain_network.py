"""NumPy reference implementation of the LSTM networks, one row and one time step at a time."""

import numpy as np


class ReferenceNetwork:
    def __init__(self, folder, network_name):
        self.tensors = {
            row["tensor"].removeprefix(f"{network_name}."): np.array(row["weights"])
            for row in folder.tables["saved_weights"]
            if row["tensor"].startswith(network_name)
        }

    def affine(self, layer, x):
        return x @ self.tensors[f"{layer}.kernel"] + self.tensors[f"{layer}.bias"][0]

    def states(self, layer, inputs):
        recurrent_kernel = self.tensors[f"{layer}.recurrent"]
        h = c = np.zeros(len(recurrent_kernel))
        for x in inputs:
            i, f, g, o = np.split(self.affine(layer, x) + h @ recurrent_kernel, 4)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            h = np.tanh(c) / (1 + np.exp(-o))
            yield h

    def output(self, states, attributes):
        context = self.affine(
            "attr2", self.affine("attr1", np.array(attributes)).clip(0)
        ).clip(0)
        return self.affine(
            "out", self.affine("head", np.concatenate([*states, context])).clip(0)
        )

    def seconds(self, codes, attributes):
        *_, final_state = self.states(
            "lstm2", self.states("lstm1", self.tensors["embedding"][codes])
        )
        return self.output([final_state], attributes)[0]

    def probabilities(self, codes, attributes):
        embeddings = self.tensors["embedding"][codes]
        bidirectional_states = zip(
            self.states("forward", embeddings),
            list(self.states("backward", embeddings[::-1]))[::-1],
        )
        exp_logits = np.exp(
            [self.output(states, attributes) for states in bidirectional_states]
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
