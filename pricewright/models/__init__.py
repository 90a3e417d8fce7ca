"""Price models: MLlib boosted trees and a data-parallel feed-forward network."""
