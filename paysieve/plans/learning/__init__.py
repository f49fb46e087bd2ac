"""Models trained on earlier weeks and applied to later ones."""
