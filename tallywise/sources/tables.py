"""Schema definitions for the jobs' input tables."""

from dataclasses import dataclass

from tallywise.functions.sqltext import quote


@dataclass(frozen=True)
class Table:
    """An input table's name and schema. `multiline` marks tables whose fields may contain line breaks."""

    name: str
    types: dict[str, str]
    multiline: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote(column)} {dtype}" for column, dtype in self.types.items()
        )

    def without(self, *columns: str) -> "Table":
        """Return a copy of this table definition without the given columns."""
        return Table(
            self.name,
            {c: dtype for c, dtype in self.types.items() if c not in columns},
            self.multiline,
        )


def declare_table(name: str, columns: str, multiline: bool = False) -> Table:
    """Build a table definition from a comma-separated list of `column type` pairs."""
    return Table(name, dict(column.split() for column in columns.split(",")), multiline)


INVOICE_LINES = declare_table(
    "invoice_lines",
    """invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz,
    price double, customer_id bigint, country string, sheet string""",
    multiline=True,
)
GAME_PURCHASES = declare_table(
    "game_purchases",
    "price bigint, device string, sex string, country string, age bigint",
)
PRODUCT_REVIEWS = declare_table(
    "product_reviews",
    """review_id bigint, reviewer_id string, product_id string, reviewer_name string, helpful string,
    review_text string, overall double, summary string, unix_review_time bigint, review_time string,
    day_diff bigint, helpful_yes bigint, total_vote bigint""",
    multiline=True,
)
MOVIES = declare_table("movies", "movie_id bigint, title string", multiline=True)
MOVIE_RATINGS = declare_table(
    "movie_ratings", "user_id bigint, movie_id bigint, rating double"
)
RESTAURANT_BILLS = declare_table(
    "restaurant_bills",
    """bill_id bigint, restaurant_id bigint, total_bill double, tip double, sex string, smoker string,
    day_name string, meal string, guests bigint""",
)
COURSE_REVIEWS = declare_table(
    "course_reviews",
    "course_review_id bigint, course_id bigint, rating double, progress double, reviewed_at timestamp_ntz",
)
PASSENGERS = declare_table(
    "passengers",
    """passenger_id bigint, survived bigint, pclass bigint, full_name string, sex string, age double,
    sib_sp bigint, parch bigint, ticket string, fare double, cabin string, embarked string""",
    multiline=True,
)
HOUSES = declare_table(
    "houses",
    """house_id bigint, ms_zoning string, lot_frontage bigint, lot_area bigint, street string, alley string,
    land_contour string, utilities string, land_slope string, neighborhood string, overall_qual bigint,
    overall_cond bigint, year_built bigint, year_remod_add bigint, exterior_1st string, exterior_2nd string,
    mas_vnr_type string, mas_vnr_area bigint, exter_qual string, exter_cond string, bsmt_qual string,
    bsmt_cond string, bsmt_exposure string, bsmt_fin_type1 string, bsmt_fin_sf1 bigint, bsmt_fin_type2 string,
    bsmt_fin_sf2 bigint, bsmt_unf_sf bigint, total_bsmt_sf bigint, heating string, heating_qc string,
    central_air string, electrical string, first_flr_sf bigint, second_flr_sf bigint, gr_liv_area bigint,
    bsmt_full_bath bigint, bsmt_half_bath bigint, bedroom_abv_gr bigint, kitchen_qual string,
    tot_rms_abv_grd bigint, functional string, fireplace_qu string, garage_type string, garage_yr_blt bigint,
    garage_finish string, garage_cars bigint, garage_area bigint, garage_qual string, garage_cond string,
    wood_deck_sf bigint, open_porch_sf bigint, enclosed_porch bigint, three_ssn_porch bigint,
    screen_porch bigint, pool_qc string, fence string, misc_feature string, yr_sold bigint, sale_type string,
    sale_price double""",
    multiline=True,
)
PATIENTS = declare_table(
    "patients",
    """patient_id bigint, pregnancies bigint, glucose bigint, blood_pressure bigint, skin_thickness bigint,
    insulin bigint, bmi double, pedigree double, age bigint, outcome bigint""",
)
AD_CAMPAIGNS = declare_table(
    "ad_campaigns",
    "campaign_id bigint, tv double, radio double, newspaper double, units_sold double",
)
PLAYERS = declare_table(
    "players",
    """player_id bigint, at_bats bigint, hits bigint, home_runs bigint, runs bigint, batted_in bigint,
    walks bigint, seasons bigint, career_at_bats bigint, career_hits bigint, career_home_runs bigint,
    career_runs bigint, career_batted_in bigint, career_walks bigint, put_outs bigint, assists bigint,
    field_errors bigint, league string, division string, new_league string, salary double""",
)
DISTRICT_ARRESTS = declare_table(
    "district_arrests",
    "district string, homicide_rate double, assault_rate double, urban_pct double, robbery_rate double",
)
