${train_features}
