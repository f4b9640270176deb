"""Named jobs composing the operators over a lakehouse folder of tables."""
