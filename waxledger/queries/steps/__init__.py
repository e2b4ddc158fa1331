"""Individual pipeline steps, for inspecting intermediate results or reusing them in a new analysis."""
