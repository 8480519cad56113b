"""Small tests with hand-calculated expected rows, mostly covering the edge cases of each rule."""
