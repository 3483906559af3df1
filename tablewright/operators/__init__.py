"""Row operators: conform and reject, latest state, histories, feed analytics, graphs, sketches."""
